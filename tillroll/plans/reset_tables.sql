-- After a reset, the six tables exist and are empty.
SELECT table_name, CAST(0 AS BIGINT) AS row_count
FROM (VALUES ('customers'), ('branches'), ('sales_reps'), ('orders'), ('order_items'), ('daily_sales_summary'))
    AS t(table_name)
