WITH ads AS (
    SELECT job_id, publisher_id, coalesce(sum(spend_hour), 0) AS spend,
        coalesce(sum(conversion), 0)::BIGINT AS applications
    FROM fact_history
    WHERE job_id <> 0 AND publisher_id <> 0
    GROUP BY ALL
),
jobs AS (
    SELECT job_id, if(sum(applications) > 0, sum(spend) / sum(applications), 0) AS job_cpa
    FROM ads
    GROUP BY job_id
)
SELECT ads.*, spend / applications AS cpa, count(*) OVER (PARTITION BY job_id) AS candidates,
    job_cpa
FROM ads JOIN jobs USING (job_id)
WHERE spend > 0 AND applications > 0
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY cpa, applications DESC, publisher_id) = 1
