-- Stored summary rows of the three calendar months ending on the newest stored date.
WITH params AS (
    SELECT CAST(date_trunc('month', max(report_date)) - INTERVAL 2 MONTH AS DATE) AS start_date,
           max(report_date) AS end_date
    FROM daily_sales_summary
)
SELECT s.*
FROM daily_sales_summary s
CROSS JOIN params p
WHERE s.report_date BETWEEN p.start_date AND p.end_date
