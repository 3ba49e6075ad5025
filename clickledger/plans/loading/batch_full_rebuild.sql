WITH new AS (SELECT * FROM tracking WHERE created_at > TIMESTAMP '2022-07-26 15:58:36'),
facts AS (SELECT {{fact_key}}, {{batch_measures}} FROM new GROUP BY ALL)
SELECT facts.*, job.company_id,
    (SELECT date_trunc('second', max(created_at)) + INTERVAL 1 SECOND FROM new) AS updated_at,
    'Cassandra' AS sources
FROM facts LEFT JOIN job ON job.id = facts.job_id
