WITH sent AS (
    SELECT strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at, job_id, custom_track, bid,
        campaign_id, group_id, publisher_id
    FROM tracking
    WHERE tracking.created_at > TIMESTAMP '2022-01-01' AND custom_track IS NOT NULL
)
SELECT to_json(sent)::VARCHAR AS payload, * FROM sent
