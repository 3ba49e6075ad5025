SELECT dates, hours, job_id, publisher_id, campaign_id, group_id,
    if(sum(clicks) > 0, round(100 * sum(spend_hour) / sum(clicks)) / 100, NULL) AS bid_set,
    sum(spend_hour) AS spend_hour,
    sum(clicks)::BIGINT AS clicks,
    sum(conversion)::BIGINT AS conversion,
    sum(qualified_application)::BIGINT AS qualified_application,
    sum(disqualified_application)::BIGINT AS disqualified_application,
    max(company_id) AS company_id, max(updated_at) AS updated_at, sources, count(*) AS merged_rows
FROM fact_history
GROUP BY ALL
