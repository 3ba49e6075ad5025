-- Whether a field that has a value in the JSON object `doc` was read as null.
(custom_track IS NULL AND (doc ->> 'custom_track') IS NOT NULL)
OR (bid IS NULL AND (doc ->> 'bid') IS NOT NULL)
OR (job_id IS NULL AND (doc ->> 'job_id') IS NOT NULL)
OR (publisher_id IS NULL AND (doc ->> 'publisher_id') IS NOT NULL)
OR (campaign_id IS NULL AND (doc ->> 'campaign_id') IS NOT NULL)
OR (group_id IS NULL AND (doc ->> 'group_id') IS NOT NULL)
