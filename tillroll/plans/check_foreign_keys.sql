-- Child values that match no parent row, for the seven references, counting child rows.
SELECT 'sales_reps' AS child_table, 'branch_id' AS child_column, CAST(c.branch_id AS BIGINT) AS missing_value,
       CAST(count(*) AS BIGINT) AS child_rows
FROM sales_reps c WHERE c.branch_id IS NOT NULL AND c.branch_id NOT IN (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL)
GROUP BY c.branch_id
UNION ALL
SELECT 'sales_orders' AS child_table, 'branch_id' AS child_column, CAST(c.branch_id AS BIGINT) AS missing_value,
       CAST(count(*) AS BIGINT) AS child_rows
FROM sales_orders c WHERE c.branch_id IS NOT NULL AND c.branch_id NOT IN (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL)
GROUP BY c.branch_id
UNION ALL
SELECT 'daily_sales_summary' AS child_table, 'branch_id' AS child_column, CAST(c.branch_id AS BIGINT) AS missing_value,
       CAST(count(*) AS BIGINT) AS child_rows
FROM daily_sales_summary c WHERE c.branch_id IS NOT NULL AND c.branch_id NOT IN (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL)
GROUP BY c.branch_id
UNION ALL
SELECT 'sales_orders' AS child_table, 'sales_rep_id' AS child_column, CAST(c.sales_rep_id AS BIGINT) AS missing_value,
       CAST(count(*) AS BIGINT) AS child_rows
FROM sales_orders c WHERE c.sales_rep_id IS NOT NULL AND c.sales_rep_id NOT IN (SELECT sales_rep_id FROM sales_reps WHERE sales_rep_id IS NOT NULL)
GROUP BY c.sales_rep_id
UNION ALL
SELECT 'daily_sales_summary' AS child_table, 'sales_rep_id' AS child_column, CAST(c.sales_rep_id AS BIGINT) AS missing_value,
       CAST(count(*) AS BIGINT) AS child_rows
FROM daily_sales_summary c WHERE c.sales_rep_id IS NOT NULL AND c.sales_rep_id NOT IN (SELECT sales_rep_id FROM sales_reps WHERE sales_rep_id IS NOT NULL)
GROUP BY c.sales_rep_id
UNION ALL
SELECT 'sales_orders' AS child_table, 'customer_id' AS child_column, CAST(c.customer_id AS BIGINT) AS missing_value,
       CAST(count(*) AS BIGINT) AS child_rows
FROM sales_orders c WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY c.customer_id
UNION ALL
SELECT 'order_items' AS child_table, 'order_id' AS child_column, CAST(c.order_id AS BIGINT) AS missing_value,
       CAST(count(*) AS BIGINT) AS child_rows
FROM order_items c WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL)
GROUP BY c.order_id
