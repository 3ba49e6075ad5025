WITH instants AS (
    SELECT job_id, publisher_id, created_at, count(*) AS clicks, sum(bid) AS spend,
        created_at > lag(created_at) OVER (PARTITION BY job_id, publisher_id ORDER BY created_at)
            + INTERVAL 10 SECOND AS follows_pause
    FROM tracking
    WHERE custom_track = 'click' AND COLUMNS('^(created_at|job_id|publisher_id)$') IS NOT NULL
    GROUP BY job_id, publisher_id, created_at
),
runs AS (
    SELECT *,
        count(*) FILTER (follows_pause) OVER (PARTITION BY job_id, publisher_id ORDER BY created_at)
            AS run
    FROM instants
)
SELECT job_id, publisher_id, min(created_at) AS first_click, max(created_at) AS last_click,
    sum(clicks)::BIGINT AS clicks, coalesce(sum(spend), 0)::BIGINT AS spend
FROM runs
GROUP BY job_id, publisher_id, run
HAVING sum(clicks) >= 5
