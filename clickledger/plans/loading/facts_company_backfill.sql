SELECT dates, hours, job_id, publisher_id, f.campaign_id, f.group_id, bid_set, spend_hour, clicks,
    conversion, qualified_application, disqualified_application,
    coalesce(f.company_id, job.company_id) AS company_id, updated_at, sources,
    f.company_id IS NULL AND job.company_id IS NOT NULL AS company_filled
FROM fact_history f LEFT JOIN job ON job.id = nullif(f.job_id, 0)
