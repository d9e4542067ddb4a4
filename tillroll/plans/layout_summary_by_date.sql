-- Every stored summary row, unchanged.
SELECT * FROM daily_sales_summary
