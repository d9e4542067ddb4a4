-- Stored summary keys (day, branch, rep) held by more than one row; nulls group together.
SELECT report_date, branch_id, sales_rep_id, CAST(count(*) AS BIGINT) AS row_count
FROM daily_sales_summary
GROUP BY report_date, branch_id, sales_rep_id
HAVING count(*) > 1
