-- The tracking topic with its payloads parsed and judged.
WITH texts AS (SELECT *, try(decode(payload)) AS body FROM tracking_topic),
objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
    FROM texts
),
fields AS (
    SELECT msg_partition, msg_offset, msg_time, payload, doc,
        CASE WHEN regexp_full_match(doc ->> 'created_at', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(doc ->> 'created_at', '%Y-%m-%d %H:%M:%S') END AS created_at,
        if(json_type(doc, 'custom_track') = 'VARCHAR', doc ->> 'custom_track', NULL)
            AS custom_track,
        try_cast(json_extract(doc, 'bid')::VARCHAR AS DOUBLE) AS bid,
        {{json_ids}}
    FROM objects
)
SELECT *,
    CASE
        WHEN doc IS NULL THEN 'bad_json'
        WHEN {{has_wrong_type}} THEN 'bad_field'
        WHEN created_at IS NULL THEN 'bad_created_at'
        ELSE 'ok'
    END AS status
FROM fields
