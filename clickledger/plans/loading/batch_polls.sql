-- The batch writer's daily polls, each over all rows written so far, with the watermark around it.
WITH RECURSIVE days AS ({{poll_days}}),
polls AS (
    SELECT 0::BIGINT AS poll, NULL::DATE AS poll_date, NULL::TIMESTAMP AS watermark,
        TIMESTAMP '2022-07-26 15:58:36' AS next_watermark
    UNION ALL
    SELECT days.poll, days.poll_date, polls.next_watermark,
        (SELECT coalesce(date_trunc('second', max(created_at)) + INTERVAL 1 SECOND,
                         polls.next_watermark)
         FROM tracking
         WHERE written_at::DATE <= days.poll_date AND created_at > polls.next_watermark)
    FROM polls JOIN days ON days.poll = polls.poll + 1
)
SELECT * FROM polls WHERE poll > 0
