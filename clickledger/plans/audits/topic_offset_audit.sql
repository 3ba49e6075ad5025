WITH messages AS (
    SELECT *, msg_offset - 1
        - lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS skipped
    FROM (
        SELECT 'tracking_topic' AS topic, * FROM tracking_topic
        UNION ALL BY NAME
        SELECT 'connector_topic' AS topic, * FROM connector_topic
    )
),
days AS (
    SELECT topic, msg_partition, msg_time::DATE AS msg_date, count(*) AS messages,
        min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
        coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
        count(*) FILTER (skipped > 0) AS gaps, coalesce(sum(skipped), 0)::BIGINT AS missing_offsets
    FROM messages
    GROUP BY ALL
)
SELECT *, messages / sum(messages) OVER (PARTITION BY topic, msg_date) AS day_share FROM days
