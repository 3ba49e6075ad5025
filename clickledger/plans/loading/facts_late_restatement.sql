WITH closed AS (
    SELECT *, written_at < TIMESTAMP '2025-03-24' AS reported
    FROM tracking
    WHERE created_at < TIMESTAMP '2025-03-24'
)
SELECT {{fact_key}},
    count(*) FILTER (NOT reported) AS late_rows,
    count(*) FILTER (custom_track = 'click' AND reported) AS clicks_before,
    count(*) FILTER (custom_track = 'click') AS clicks_after,
    count(*) FILTER (custom_track = 'conversion' AND reported) AS applications_before,
    count(*) FILTER (custom_track = 'conversion') AS applications_after,
    coalesce(sum(bid) FILTER (custom_track = 'click' AND reported), 0)::BIGINT AS spend_before,
    coalesce(sum(bid) FILTER (custom_track = 'click'), 0)::BIGINT AS spend_after
FROM closed
GROUP BY ALL
HAVING late_rows > 0
