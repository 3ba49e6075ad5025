SELECT
    CASE grouping(campaign_id, group_id, job_id)
        WHEN 0 THEN 'job' WHEN 1 THEN 'group' WHEN 3 THEN 'campaign' ELSE 'total'
    END AS grain,
    campaign_id, group_id, job_id, coalesce(sum(spend_hour), 0) AS spend,
    coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(conversion), 0)::BIGINT AS applications,
    coalesce(sum(qualified_application), 0)::BIGINT AS qualified,
    coalesce(sum(disqualified_application), 0)::BIGINT AS disqualified,
    if(sum(clicks) > 0, 100 * applications / sum(clicks), 0) AS conversion_rate,
    if(qualified > 0, spend / qualified, 0) AS cpql
FROM fact_history
GROUP BY ROLLUP (campaign_id, group_id, job_id)
HAVING count(*) > 0
