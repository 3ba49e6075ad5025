SELECT created_at, custom_track, bid, job_id, publisher_id, campaign_id, group_id,
    count(DISTINCT create_time) AS key_count, min(create_time) AS first_key,
    if(custom_track = 'click', (key_count - 1) * coalesce(bid, 0), 0) AS surplus_spend
FROM tracking
WHERE created_at IS NOT NULL
GROUP BY created_at, custom_track, bid, job_id, publisher_id, campaign_id, group_id
HAVING key_count > 1
