WITH latest AS (
    SELECT * FROM ({{connector_events}})
    QUALIFY row_number() OVER (
        PARTITION BY create_time ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
    ) = 1
)
SELECT {{fact_key}}, {{event_measures}} FROM latest WHERE created_at IS NOT NULL GROUP BY ALL
