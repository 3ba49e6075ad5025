WITH clicks AS (
    SELECT publisher_id, bid, coalesce(p.bid_low, 5) AS low, coalesce(p.bid_high, 10) AS high,
        CASE
            WHEN bid IS NULL THEN 'null' WHEN bid < low THEN 'below' WHEN bid > high THEN 'above'
            ELSE 'in'
        END AS place
    FROM tracking LEFT JOIN publisher_profile p USING (publisher_id)
    WHERE custom_track = 'click'
)
SELECT publisher_id, low AS bid_low, high AS bid_high,
    count(*) FILTER (place = 'null') AS null_bids, count(*) FILTER (place = 'below') AS below_range,
    count(*) FILTER (place = 'above') AS above_range, count(*) FILTER (place = 'in') AS in_range,
    coalesce(sum(bid::BIGINT - high) FILTER (place = 'above'), 0)::BIGINT AS overspend
FROM clicks
GROUP BY ALL
