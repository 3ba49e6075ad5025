WITH judged AS (
    SELECT create_time,
        concat_ws(
            ',',
            if({{key_time}} IS NULL, 'bad_key', NULL),
            if(created_at IS NULL, 'no_time', NULL),
            if(created_at > written_at + INTERVAL 1 MINUTE, 'future_time', NULL),
            if(custom_track IN ('click', 'conversion', 'qualified', 'unqualified'),
                NULL, 'bad_track'),
            if(job_id IS NULL, 'no_job', NULL),
            if(publisher_id IS NULL, 'no_publisher', NULL),
            if(custom_track = 'click' AND (bid IS NULL OR bid <= 0), 'bad_bid', NULL)
        ) AS reasons
    FROM tracking
)
SELECT create_time, count(*) AS copies, reasons = '' AS is_valid, reasons FROM judged GROUP BY ALL
