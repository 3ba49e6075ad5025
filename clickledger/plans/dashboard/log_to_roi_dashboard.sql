WITH facts AS ({{batch_full_rebuild}})
SELECT * FROM ({{publisher_costs}})
WHERE dates >= DATE '2025-03-30' - 7
ORDER BY cpql NULLS FIRST
