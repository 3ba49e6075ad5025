-- The newest event written so far always passes, so it is also the copy's newest.
WITH polls AS (
    SELECT poll_date,
        (SELECT max(created_at) FROM tracking WHERE written_at::DATE < poll_date) AS newest
    FROM ({{poll_days}})
)
SELECT create_time, created_at, custom_track, bid, job_id, publisher_id, campaign_id, group_id,
    min(poll_date) AS poll_date
FROM polls JOIN tracking
    ON written_at::DATE <= poll_date
    AND created_at > coalesce(newest - INTERVAL 6 HOUR, TIMESTAMP '-infinity')
GROUP BY ALL
