WITH dry AS (SELECT * FROM ({{job_days}}) WHERE spend > 0 AND applications = 0),
starts AS (
    SELECT job_id, dates AS first_day
    FROM dry ANTI JOIN dry eve ON eve.job_id = dry.job_id AND eve.dates = dry.dates - 1
)
SELECT dry.job_id, first_day, max(dates) AS last_day, count(*)::INTEGER AS dry_days,
    sum(clicks)::BIGINT AS clicks, sum(spend) AS spend
FROM dry ASOF JOIN starts ON starts.job_id = dry.job_id AND dates >= first_day
GROUP BY ALL
HAVING dry_days >= 3
