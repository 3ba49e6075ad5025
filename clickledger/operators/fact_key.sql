-- The fact key of an event.
created_at::DATE AS dates, hour(created_at)::INTEGER AS hours,
job_id, publisher_id, campaign_id, group_id
