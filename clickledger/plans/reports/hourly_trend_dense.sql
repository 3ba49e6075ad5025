WITH taken AS (
    SELECT *, dates + to_hours(hours) AS hour_start
    FROM fact_history
    WHERE dates BETWEEN DATE '2025-01-06' AND DATE '2025-03-02' AND hours BETWEEN 0 AND 23
),
grid AS (
    SELECT publisher_id,
        unnest(range(TIMESTAMP '2025-01-06', TIMESTAMP '2025-03-03', INTERVAL 1 HOUR))
            AS metric_time
    FROM (SELECT DISTINCT publisher_id FROM taken)
),
series AS (
    SELECT grid.publisher_id, metric_time, coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(conversion), 0)::BIGINT AS applications, coalesce(sum(spend_hour), 0) AS spend
    FROM grid LEFT JOIN taken
        ON taken.publisher_id IS NOT DISTINCT FROM grid.publisher_id AND hour_start = metric_time
    GROUP BY ALL
)
SELECT *,
    sum(spend) OVER (PARTITION BY publisher_id, metric_time::DATE ORDER BY metric_time)
        AS day_spend_so_far
FROM series
