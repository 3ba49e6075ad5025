WITH resolved AS (
    SELECT id AS publisher_id, coalesce(profile_name, 'Unknown') AS profile_name,
        coalesce(bid_low, 5) AS bid_low, coalesce(bid_high, 10) AS bid_high,
        coalesce(quality, 'MED') AS quality, coalesce(traffic, 'MED') AS traffic,
        CASE traffic WHEN 'HIGH' THEN 10 WHEN 'LOW' THEN 2 ELSE 5 END AS weight,
        (SELECT count(*) FROM tracking WHERE tracking.publisher_id = id) AS event_rows
    FROM (SELECT DISTINCT id FROM master_publisher) LEFT JOIN publisher_profile ON publisher_id = id
)
SELECT * EXCLUDE (event_rows), weight / sum(weight) OVER () AS planned_share, event_rows,
    if(sum(event_rows) OVER () > 0, event_rows / sum(event_rows) OVER (), 0) AS observed_share
FROM resolved
