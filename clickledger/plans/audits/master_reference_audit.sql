WITH issues AS (
    SELECT 'unknown_job' AS issue, job_id AS ref_id, *
    FROM tracking ANTI JOIN job ON id = job_id
    WHERE job_id IS NOT NULL
    UNION ALL
    SELECT 'unknown_publisher', publisher_id, *
    FROM tracking ANTI JOIN master_publisher ON id = publisher_id
    WHERE publisher_id IS NOT NULL
    UNION ALL
    SELECT 'campaign_mismatch', job_id, t.*
    FROM tracking t JOIN job ON id = job_id AND t.campaign_id <> job.campaign_id
    UNION ALL
    SELECT 'group_mismatch', job_id, t.*
    FROM tracking t JOIN job ON id = job_id AND t.group_id <> job.group_id
)
SELECT issue, ref_id, count(*) AS event_rows,
    coalesce(sum(bid) FILTER (custom_track = 'click'), 0)::BIGINT AS spend,
    min(written_at) AS first_written, max(written_at) AS last_written
FROM issues
GROUP BY ALL
