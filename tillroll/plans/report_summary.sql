-- Six-month report read from the stored summary, as of its latest refresh time.
WITH params AS (
    SELECT CAST(CAST(max(refreshed_at) AS DATE) - INTERVAL 6 MONTH AS DATE) AS cutoff
    FROM daily_sales_summary
)
SELECT b.branch_name,
       r.rep_name,
       s.report_date,
       s.total_orders,
       s.total_items,
       s.gross_sales,
       s.refreshed_at
FROM daily_sales_summary s
JOIN branches b ON b.branch_id = s.branch_id
JOIN sales_reps r ON r.sales_rep_id = s.sales_rep_id
CROSS JOIN params p
WHERE s.report_date >= p.cutoff
ORDER BY s.report_date DESC, s.gross_sales DESC
