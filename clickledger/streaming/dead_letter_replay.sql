WITH letters AS (
    SELECT *, doc ->> 'created_at' AS raw, json_type(doc, 'created_at') LIKE '%INT' AS is_integer
    FROM ({{tracking_messages}})
    WHERE status = 'bad_created_at'
)
SELECT msg_partition, msg_offset, if(is_integer, 'epoch_millis', 'iso_text') AS time_form,
    CASE
        WHEN is_integer AND try_cast(raw AS BIGINT) BETWEEN 0 AND 253402300799999
            THEN epoch_ms(raw::BIGINT)
        WHEN regexp_full_match(raw, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z?')
            THEN try_cast(raw AS TIMESTAMP)
    END AS ts,
    custom_track, bid, job_id, publisher_id, campaign_id, group_id
FROM letters
WHERE ts IS NOT NULL
