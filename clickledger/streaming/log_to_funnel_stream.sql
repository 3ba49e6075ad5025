SELECT *, {{funnel_rates}}
FROM (
    SELECT ifnull(job_id, 0) AS job_id, created_at::DATE AS dates,
        count(*) FILTER (custom_track = 'click') AS total_clicks,
        count(*) FILTER (custom_track = 'conversion') AS total_apps,
        count(*) FILTER (custom_track = 'qualified') AS total_qualified
    FROM tracking
    WHERE custom_track IS NOT NULL AND created_at > TIMESTAMP '2022-01-01'
    GROUP BY 1, 2
)
