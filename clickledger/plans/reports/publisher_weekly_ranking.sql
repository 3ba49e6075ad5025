WITH weeks AS (
    SELECT date_trunc('week', dates)::DATE AS week_start, publisher_id,
        (SELECT min(publisher_name) FROM master_publisher WHERE id = publisher_id)
            AS publisher_name,
        coalesce(sum(spend_hour), 0) AS spend,
        coalesce(sum(qualified_application), 0)::BIGINT AS qualified,
        if(qualified > 0, spend / qualified, NULL) AS cpql
    FROM fact_history
    WHERE dates IS NOT NULL AND publisher_id <> 0
    GROUP BY week_start, publisher_id
),
placed AS (
    SELECT *,
        CASE WHEN cpql IS NOT NULL THEN (
            SELECT 1 + count(*) FROM weeks rival
            WHERE rival.week_start = weeks.week_start AND rival.cpql < weeks.cpql
        )::INTEGER END AS place
    FROM weeks
)
SELECT placed.*, earlier.cpql AS previous_cpql, earlier.place AS previous_place
FROM placed LEFT JOIN placed earlier
    ON earlier.publisher_id = placed.publisher_id AND earlier.week_start = placed.week_start - 7
