WITH polls AS ({{batch_polls}}),
loaded AS (
    SELECT poll, create_time, created_at
    FROM polls JOIN tracking ON written_at::DATE <= poll_date AND created_at > watermark
),
states AS (
    SELECT *, (SELECT max(created_at) FROM loaded WHERE loaded.poll < polls.poll) AS newest_loaded
    FROM polls
)
SELECT DISTINCT create_time, created_at, written_at, custom_track, bid, watermark,
    CASE
        WHEN created_at IS NULL THEN 'no_time'
        WHEN created_at > newest_loaded THEN 'rounding'
        ELSE 'late'
    END AS reason
FROM tracking JOIN states ON poll_date = written_at::DATE
WHERE create_time NOT IN (SELECT create_time FROM loaded)
