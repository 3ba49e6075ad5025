WITH polls AS ({{batch_polls}}),
facts AS (
    SELECT {{fact_key}}, {{batch_measures}}, next_watermark
    FROM polls JOIN tracking ON written_at::DATE <= poll_date AND created_at > watermark
    GROUP BY ALL
)
SELECT facts.* EXCLUDE (next_watermark), job.company_id, next_watermark AS updated_at,
    'Cassandra' AS sources
FROM facts LEFT JOIN job ON job.id = facts.job_id
