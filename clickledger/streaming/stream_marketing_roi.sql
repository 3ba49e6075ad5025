WITH days AS (
    SELECT publisher_id, created_at::DATE AS dates, {{event_measures}}
    FROM ({{tracking_messages}})
    WHERE status = 'ok'
    GROUP BY ALL
)
SELECT publisher_id,
    (SELECT min(publisher_name) FROM master_publisher WHERE id = publisher_id) AS publisher_name,
    dates, spend_hour AS total_spend, if(clicks > 0, spend_hour / clicks, 0) AS cpc,
    if(conversion > 0, spend_hour / conversion, 0) AS cpa,
    if(qualified_application > 0, spend_hour / qualified_application, 0) AS cpql
FROM days
