SELECT coalesce(f.company_id, job.company_id) AS company_id,
    date_trunc('month', dates)::DATE AS month_start,
    count(DISTINCT nullif(job_id, 0)) AS active_jobs, coalesce(sum(spend_hour), 0) AS spend,
    coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(conversion), 0)::BIGINT AS applications,
    coalesce(sum(qualified_application), 0)::BIGINT AS qualified,
    if(applications > 0, spend / applications, 0) AS cpa
FROM (SELECT DISTINCT * FROM fact_history WHERE dates IS NOT NULL) f LEFT JOIN job ON id = job_id
GROUP BY 1, 2
