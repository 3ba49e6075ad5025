SELECT *, date_diff(
    'microsecond', silent_from, coalesce(resumed_at, (SELECT max(written_at) FROM tracking))
) / 1e6 AS silent_seconds
FROM (
    SELECT publisher_id, written_at AS silent_from,
        lead(written_at) OVER (PARTITION BY publisher_id ORDER BY written_at) AS resumed_at
    FROM tracking
    WHERE publisher_id IS NOT NULL
)
WHERE silent_seconds > 3600
