SELECT {{fact_key}}, coalesce({{mean_click_bid}}, 0) AS bid_set,
    count(bid) FILTER (custom_track = 'click') AS bid_count, {{event_measures}}
FROM ({{tracking_messages}})
WHERE status = 'ok'
GROUP BY ALL
