SELECT id AS publisher_id, min(publisher_name) AS publisher_name, count(*) AS master_rows,
    count(DISTINCT publisher_name) AS distinct_names
FROM master_publisher
GROUP BY id
