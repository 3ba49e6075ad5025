WITH totals AS (
    SELECT publisher_id, dates, hours, coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(spend_hour), 0) AS spend
    FROM fact_history
    WHERE dates IS NOT NULL AND publisher_id IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *,
        (SELECT coalesce(sum(past.clicks), 0) FROM totals past
         WHERE past.publisher_id = totals.publisher_id AND past.hours = totals.hours
            AND past.dates BETWEEN totals.dates - 7 AND totals.dates - 1) AS week_clicks
    FROM totals
    WHERE clicks >= 10 AND dates >= (SELECT min(dates) + 7 FROM totals)
)
SELECT * EXCLUDE (week_clicks), week_clicks / 7 AS usual_clicks
FROM compared
WHERE 7 * clicks > 3 * week_clicks
