WITH jobs AS (
    SELECT job.company_id, job_id, coalesce(sum(qualified_application), 0)::BIGINT AS qualified,
        coalesce(sum(conversion), 0)::BIGINT AS applications, coalesce(sum(spend_hour), 0) AS spend
    FROM fact_history JOIN job ON id = job_id
    WHERE job.company_id IS NOT NULL
    GROUP BY ALL
)
SELECT company_id,
    (row_number() OVER (company ORDER BY qualified DESC, applications DESC, job_id))::INTEGER
        AS place,
    job_id, qualified, applications, spend,
    if(sum(spend) OVER company > 0, spend / sum(spend) OVER company, 0) AS spend_share
FROM jobs
WINDOW company AS (PARTITION BY company_id)
QUALIFY place <= 3
