SELECT 'kpi_totals' AS output_name, count(*) AS row_count,
    coalesce(sum(total_clicks), 0)::DOUBLE AS control_total
FROM ({{kpi_totals}})
UNION ALL
SELECT 'hourly_trend_view', count(*), coalesce(sum(traffic_volume), 0) FROM ({{hourly_trend_view}})
UNION ALL
SELECT 'hourly_trend_panel', count(*), coalesce(sum(traffic_volume), 0)
FROM ({{hourly_trend_panel}})
UNION ALL
SELECT 'marketing_roi_view', count(*), coalesce(sum(total_spend), 0) FROM ({{marketing_roi_view}})
UNION ALL
SELECT 'marketing_roi_panel', count(*), coalesce(sum(total_spend), 0) FROM ({{marketing_roi_panel}})
UNION ALL
SELECT 'job_funnel_view', count(*), coalesce(sum(total_clicks), 0) FROM ({{job_funnel_view}})
UNION ALL
SELECT 'job_funnel_top20', count(*), coalesce(sum(total_clicks), 0) FROM ({{job_funnel_top20}})
