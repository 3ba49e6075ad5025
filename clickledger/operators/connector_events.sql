-- The well-formed messages of the connector topic, parsed.
WITH texts AS (SELECT *, try(decode(payload)) AS body FROM connector_topic),
objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
    FROM texts
),
fields AS (
    SELECT msg_partition, msg_offset, msg_time, doc,
        if(json_type(doc, 'create_time') = 'VARCHAR', doc ->> 'create_time', NULL) AS create_time,
        if(json_type(doc, 'created_at') LIKE '%INT', try_cast(doc ->> 'created_at' AS BIGINT), NULL)
            AS millis,
        if(json_type(doc, 'custom_track') = 'VARCHAR', doc ->> 'custom_track', NULL)
            AS custom_track,
        if(json_type(doc, 'bid') LIKE '%INT', try_cast(doc ->> 'bid' AS INTEGER), NULL) AS bid,
        {{json_ids}}
    FROM objects
)
SELECT create_time, msg_partition, msg_offset, msg_time, epoch_ms(millis) AS created_at,
    custom_track, bid, job_id, publisher_id, campaign_id, group_id
FROM fields
WHERE create_time IS NOT NULL
    AND (millis IS NULL) = ((doc ->> 'created_at') IS NULL)
    AND NOT ({{has_wrong_type}})
