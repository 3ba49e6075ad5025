WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY f) > 1 AS is_surplus,
        [hours, ifnull(job_id, 0), ifnull(publisher_id, 0), ifnull(campaign_id, 0),
         ifnull(group_id, 0)] AS filled_key
    FROM fact_history f
)
SELECT dates, count(*) AS fact_rows, coalesce(sum(spend_hour), 0) AS spend,
    count(*) FILTER (is_surplus) AS surplus_rows,
    coalesce(sum(clicks) FILTER (is_surplus), 0)::BIGINT AS surplus_clicks,
    coalesce(sum(spend_hour) FILTER (is_surplus), 0) AS surplus_spend,
    count(DISTINCT filled_key) FILTER (sources = 'Cassandra')
        + count(DISTINCT filled_key) FILTER (sources = 'Kafka')
        - count(DISTINCT filled_key) FILTER (sources IN ('Cassandra', 'Kafka')) AS shared_keys
FROM numbered
GROUP BY dates
