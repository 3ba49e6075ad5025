WITH clicks AS (
    SELECT DISTINCT * FROM tracking
    WHERE custom_track = 'click' AND COLUMNS('^(created_at|bid|job_id|publisher_id)$') IS NOT NULL
),
numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY job_id, publisher_id ORDER BY created_at, create_time) AS n,
        row_number() OVER (PARTITION BY job_id, publisher_id, bid ORDER BY created_at, create_time)
            AS n_of_bid
    FROM clicks
),
periods AS (
    SELECT job_id, publisher_id, bid, min(n) AS first_n, min(created_at) AS valid_from,
        count(*) AS clicks
    FROM numbered
    GROUP BY job_id, publisher_id, bid, n - n_of_bid
)
SELECT job_id, publisher_id, row_number() OVER ad AS period_no, bid,
    lag(bid) OVER ad AS previous_bid, valid_from, lead(valid_from) OVER ad AS valid_to, clicks
FROM periods
WINDOW ad AS (PARTITION BY job_id, publisher_id ORDER BY first_n)
