SELECT * FROM ({{marketing_roi_view}})
WHERE dates >= DATE '2025-03-03' - 7
ORDER BY cpql NULLS FIRST
