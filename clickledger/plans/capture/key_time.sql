-- The time inside the key `create_time`, null unless it is a TimeUUID.
CASE WHEN regexp_full_match(
    lower(create_time), '[0-9a-f]{8}-[0-9a-f]{4}-1[0-9a-f]{3}-[0-9a-f]{4}-[0-9a-f]{12}'
) THEN TIMESTAMP '1582-10-15' + to_microseconds(
    ('0x' || create_time[16:18] || create_time[10:13] || create_time[1:8])::BIGINT // 10
) END
