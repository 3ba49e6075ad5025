WITH texts AS (
    SELECT 'tracking_topic' AS topic, *, try(decode(payload)) AS body FROM tracking_topic
    UNION ALL BY NAME
    SELECT 'connector_topic' AS topic, *, try(decode(payload)) AS body FROM connector_topic
),
objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
    FROM texts
),
members AS (
    SELECT topic, msg_time, member.key AS field_name,
        CASE
            WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type)
        END AS json_type
    FROM objects, json_each(doc) member
    QUALIFY row_number() OVER (
        PARTITION BY topic, msg_partition, msg_offset, member.key ORDER BY member.id DESC
    ) = 1
    UNION ALL
    SELECT topic, msg_time, NULL, 'unreadable' FROM objects WHERE doc IS NULL
)
SELECT topic, msg_time::DATE AS msg_date, field_name, json_type, count(*) AS messages
FROM members
GROUP BY ALL
