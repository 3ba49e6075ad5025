SELECT job_id, publisher_id, count(*) AS estimated_clicks,
    (sum(count(*)) OVER ())::BIGINT AS all_clicks
FROM tracking
WHERE custom_track = 'click' AND job_id IS NOT NULL AND publisher_id IS NOT NULL
GROUP BY job_id, publisher_id
QUALIFY 1000 * estimated_clicks >= all_clicks
