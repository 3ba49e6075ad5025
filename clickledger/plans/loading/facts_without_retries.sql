-- A stream row with a 0 id may stand twice in one load; the load's other rows show its retries.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY f) AS copy, count(*) OVER (PARTITION BY f) AS copies,
        (sources = 'Kafka' AND 0 IN (job_id, publisher_id, campaign_id, group_id)) IS TRUE AS unsure
    FROM fact_history f
)
SELECT dates, hours, job_id, publisher_id, campaign_id, group_id, bid_set, spend_hour,
    clicks, conversion, qualified_application, disqualified_application, company_id, updated_at,
    sources
FROM numbered
QUALIFY copy = 1 OR unsure AND (copy - 1) % coalesce(
    min(copies) FILTER (NOT unsure) OVER (PARTITION BY sources, updated_at), 1) = 0
