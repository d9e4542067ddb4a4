-- Key values held by more than one row, or null, in each table's key column.
SELECT 'branches' AS table_name, CAST(branch_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM branches GROUP BY branch_id HAVING count(*) > 1 OR branch_id IS NULL
UNION ALL
SELECT 'sales_reps' AS table_name, CAST(sales_rep_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM sales_reps GROUP BY sales_rep_id HAVING count(*) > 1 OR sales_rep_id IS NULL
UNION ALL
SELECT 'customers' AS table_name, CAST(customer_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM customers GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'sales_orders' AS table_name, CAST(order_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM sales_orders GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, CAST(order_item_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM order_items GROUP BY order_item_id HAVING count(*) > 1 OR order_item_id IS NULL
UNION ALL
SELECT 'daily_sales_summary' AS table_name, CAST(summary_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM daily_sales_summary GROUP BY summary_id HAVING count(*) > 1 OR summary_id IS NULL
