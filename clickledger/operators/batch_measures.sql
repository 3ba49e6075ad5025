-- The fact measures of a group of events as the batch writer stores them.
{{mean_click_bid}} AS bid_set,
(sum(bid) FILTER (custom_track = 'click'))::DOUBLE AS spend_hour,
nullif(count(*) FILTER (custom_track = 'click'), 0) AS clicks,
nullif(count(*) FILTER (custom_track = 'conversion'), 0) AS conversion,
nullif(count(*) FILTER (custom_track = 'qualified'), 0) AS qualified_application,
nullif(count(*) FILTER (custom_track = 'unqualified'), 0) AS disqualified_application
