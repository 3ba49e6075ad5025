SELECT sources, updated_at, count(*) AS fact_rows, count(DISTINCT f) AS distinct_rows,
    count(*) FILTER (dates IS NULL) AS undated_rows,
    coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(spend_hour), 0) AS spend,
    min(dates + to_hours(hours)) AS first_hour, max(dates + to_hours(hours)) AS last_hour,
    (epoch_us(updated_at) - epoch_us(lag(updated_at) OVER loads)) / 1e6
        AS seconds_since_previous
FROM fact_history f
GROUP BY sources, updated_at
WINDOW loads AS (PARTITION BY sources ORDER BY updated_at)
