WITH marks AS (
    SELECT scope, coalesce(max(updated_at), TIMESTAMP '2022-07-26 15:58:36') AS watermark
    FROM (VALUES ('Cassandra'), ('Kafka'), ('all')) scopes(scope)
    LEFT JOIN fact_history ON scope IN (sources, 'all')
    GROUP BY scope
)
SELECT scope, watermark,
    (SELECT count(*) FROM tracking WHERE created_at > watermark) AS pending_rows,
    log_latest,
    if(log_latest > watermark, date_trunc('second', log_latest) + INTERVAL 1 SECOND, watermark)
        AS next_watermark
FROM marks, (SELECT max(created_at) AS log_latest FROM tracking)
