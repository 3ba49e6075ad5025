-- Spend and unit costs of the table `facts` per publisher, name and day.
SELECT publisher_id, publisher_name, dates, spend AS total_spend,
    if(clicks > 0, spend / clicks, 0) AS cpc,
    if(applications > 0, spend / applications, 0) AS cpa,
    if(qualified > 0, spend / qualified, 0) AS cpql
FROM (
    SELECT publisher_id, publisher_name, dates, sum(spend_hour) AS spend, sum(clicks) AS clicks,
        sum(conversion) AS applications, sum(qualified_application) AS qualified
    FROM facts LEFT JOIN master_publisher ON id = publisher_id
    GROUP BY ALL
)
