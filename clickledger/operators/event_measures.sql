-- The fact measures of a group of events, 0 where there is nothing to count.
coalesce(sum(bid) FILTER (custom_track = 'click'), 0)::DOUBLE AS spend_hour,
count(*) FILTER (custom_track = 'click') AS clicks,
count(*) FILTER (custom_track = 'conversion') AS conversion,
count(*) FILTER (custom_track = 'qualified') AS qualified_application,
count(*) FILTER (custom_track = 'unqualified') AS disqualified_application
