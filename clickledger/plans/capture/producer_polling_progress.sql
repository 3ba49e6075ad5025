WITH RECURSIVE days AS ({{poll_days}}),
polls AS (
    SELECT 0::BIGINT AS poll, NULL::DATE AS poll_date, 0::BIGINT AS sent,
        NULL::TIMESTAMP AS position_before, TIMESTAMP '2022-01-01' AS position_after
    UNION ALL
    SELECT days.poll, days.poll_date, new.sent, polls.position_after,
        coalesce(new.newest, polls.position_after)
    FROM polls
    JOIN days ON days.poll = polls.poll + 1,
    LATERAL (
        SELECT count(*) AS sent, max(created_at) AS newest
        FROM tracking
        WHERE written_at::DATE <= days.poll_date
            AND custom_track IS NOT NULL
            AND created_at > polls.position_after
    ) new
)
SELECT * EXCLUDE (poll) FROM polls WHERE poll > 0
