SELECT panel, 1::BIGINT AS row_count, control_total
FROM (
    UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM ({{kpi_totals}}))
    ON COLUMNS(*) INTO NAME panel VALUE control_total
)
UNION ALL
SELECT * FROM ({{dashboard_refresh}})
WHERE output_name IN ('hourly_trend_panel', 'marketing_roi_panel', 'job_funnel_top20')
