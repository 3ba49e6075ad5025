-- The rates between the totals of a funnel row, in percent.
if(total_clicks > 0, 100 * total_apps / total_clicks, 0) AS conversion_rate,
if(total_apps > 0, 100 * total_qualified / total_apps, 0) AS qualification_rate
