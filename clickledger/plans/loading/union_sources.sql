WITH logged AS (
    SELECT {{fact_key}}, {{batch_measures}}
    FROM tracking
    WHERE created_at < TIMESTAMP '2025-03-24'
    GROUP BY ALL
),
streamed AS (
    SELECT {{fact_key}}, {{mean_click_bid}} AS bid_set, {{event_measures}}
    FROM ({{tracking_messages}})
    WHERE status = 'ok' AND created_at >= TIMESTAMP '2025-03-24'
    GROUP BY ALL
)
SELECT logged.*, job.company_id, 'Cassandra' AS sources
FROM logged LEFT JOIN job ON job.id = logged.job_id
UNION ALL
SELECT dates, coalesce(COLUMNS(* EXCLUDE (dates)), 0), NULL, 'Kafka' FROM streamed
