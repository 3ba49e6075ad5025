WITH banded AS (
    SELECT coalesce(quality, 'MED') AS quality, custom_track,
        CASE WHEN job_id % 3 = 0 THEN 'HOT' WHEN job_id % 2 = 0 THEN 'DEAD' ELSE 'MED' END
            AS job_band
    FROM tracking LEFT JOIN publisher_profile USING (publisher_id)
    WHERE job_id IS NOT NULL AND custom_track IN ('click', 'conversion', 'qualified', 'unqualified')
),
pairs AS (
    SELECT quality, job_band, count(*) AS pair_rows,
        if(job_band = 'DEAD', 1,
           10 + CASE quality WHEN 'HIGH' THEN 30 WHEN 'LOW' THEN -5 ELSE 0 END
              + if(job_band = 'HOT', 40, 0)) AS conversion_threshold,
        CASE quality WHEN 'HIGH' THEN 70 WHEN 'LOW' THEN 20 ELSE 50 END AS qualify_threshold,
        0.2 * (conversion_threshold + 1) / 101 AS p, (qualify_threshold + 1) / 101 AS q
    FROM banded
    GROUP BY quality, job_band
),
tracks AS (
    SELECT *, unnest(['click', 'conversion', 'qualified', 'unqualified']) AS custom_track,
        unnest([1 - p, p * q / 2, p * q / 2, p * (1 - q)]) AS chance
    FROM pairs
)
SELECT quality, job_band, custom_track, conversion_threshold, qualify_threshold,
    pair_rows * chance AS expected, coalesce(observed, 0) AS observed
FROM tracks
LEFT JOIN (SELECT *, count(*) AS observed FROM banded GROUP BY ALL)
    USING (quality, job_band, custom_track)
