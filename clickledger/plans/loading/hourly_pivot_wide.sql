SELECT {{fact_key}},
    nullif(count(*) FILTER (custom_track = 'click'), 0) AS click_count,
    (sum(bid) FILTER (custom_track = 'click'))::BIGINT AS click_spend,
    avg(bid) FILTER (custom_track = 'click') AS click_avg_bid,
    nullif(count(*) FILTER (custom_track = 'conversion'), 0) AS conversion_count,
    (sum(bid) FILTER (custom_track = 'conversion'))::BIGINT AS conversion_spend,
    avg(bid) FILTER (custom_track = 'conversion') AS conversion_avg_bid,
    nullif(count(*) FILTER (custom_track = 'qualified'), 0) AS qualified_count,
    (sum(bid) FILTER (custom_track = 'qualified'))::BIGINT AS qualified_spend,
    avg(bid) FILTER (custom_track = 'qualified') AS qualified_avg_bid,
    nullif(count(*) FILTER (custom_track = 'unqualified'), 0) AS unqualified_count,
    (sum(bid) FILTER (custom_track = 'unqualified'))::BIGINT AS unqualified_spend,
    avg(bid) FILTER (custom_track = 'unqualified') AS unqualified_avg_bid
FROM tracking
WHERE created_at IS NOT NULL
GROUP BY ALL
