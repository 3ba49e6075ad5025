-- The days on which the log was written to, numbered in order.
SELECT poll_date, row_number() OVER (ORDER BY poll_date) AS poll
FROM (SELECT DISTINCT written_at::DATE AS poll_date FROM tracking)
