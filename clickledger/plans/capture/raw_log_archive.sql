SELECT if(moved_at IS NULL, 'log', 'archive') AS store,
    if(moved_at IS NULL, NULL, created_at::DATE) AS archive_day, moved_at,
    create_time, created_at, bid, campaign_id, custom_track, group_id, job_id, publisher_id,
    written_at
FROM (
    SELECT *, CASE
        WHEN written_at < TIMESTAMP '2025-03-10' THEN TIMESTAMP '2025-03-10'
        WHEN written_at < TIMESTAMP '2025-03-17' THEN TIMESTAMP '2025-03-17'
    END AS moved_at
    FROM tracking
)
