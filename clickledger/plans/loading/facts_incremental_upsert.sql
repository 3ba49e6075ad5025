WITH parts AS (
    SELECT * FROM fact_history WHERE dates IS NOT NULL
    UNION ALL BY NAME
    SELECT {{fact_key}}, {{event_measures}}
    FROM (SELECT DISTINCT * FROM tracking WHERE created_at IS NOT NULL)
    GROUP BY ALL
)
SELECT dates, hours, job_id, publisher_id, campaign_id, group_id,
    coalesce(sum(spend_hour), 0) AS spend_hour,
    coalesce(sum(clicks), 0)::BIGINT AS clicks,
    coalesce(sum(conversion), 0)::BIGINT AS conversion,
    coalesce(sum(qualified_application), 0)::BIGINT AS qualified_application,
    coalesce(sum(disqualified_application), 0)::BIGINT AS disqualified_application
FROM parts
GROUP BY ALL
