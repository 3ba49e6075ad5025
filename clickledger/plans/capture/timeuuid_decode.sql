SELECT create_time, {{key_time}} AS key_time,
    epoch_us(created_at) - epoch_us(key_time) AS drift_micros
FROM (SELECT DISTINCT * FROM tracking)
