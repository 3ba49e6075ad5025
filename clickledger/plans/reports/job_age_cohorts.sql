WITH days AS ({{job_days}}),
jobs AS (
    SELECT job_id, min(dates) AS first_day, date_trunc('week', first_day)::DATE AS cohort_week
    FROM days
    GROUP BY job_id
),
cohorts AS (SELECT cohort_week, count(*) AS cohort_jobs FROM jobs GROUP BY ALL)
SELECT cohort_week, ((dates - first_day) // 7)::INTEGER AS age_weeks, cohort_jobs,
    count(DISTINCT job_id) AS active_jobs, sum(clicks)::BIGINT AS clicks,
    sum(applications)::BIGINT AS applications, sum(spend) AS spend
FROM days JOIN jobs USING (job_id) JOIN cohorts USING (cohort_week)
GROUP BY ALL
