SELECT created_at AS ts, job_id, custom_track, bid, campaign_id, group_id, publisher_id
FROM tracking
WHERE created_at > (
    SELECT coalesce(max(updated_at), TIMESTAMP '2022-07-26 15:58:36')
    FROM fact_history
    WHERE sources = 'Cassandra'
)
