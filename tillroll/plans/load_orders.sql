-- Violations of the order feed loaded as one batch into an empty orders table.
SELECT 'not_null' AS rule, column_name, order_id, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT order_id, 'customer_id' AS column_name FROM sales_orders WHERE customer_id IS NULL
    UNION ALL
    SELECT order_id, 'sales_rep_id' AS column_name FROM sales_orders WHERE sales_rep_id IS NULL
    UNION ALL
    SELECT order_id, 'branch_id' AS column_name FROM sales_orders WHERE branch_id IS NULL
    UNION ALL
    SELECT order_id, 'order_date' AS column_name FROM sales_orders WHERE order_date IS NULL
    UNION ALL
    SELECT order_id, 'status' AS column_name FROM sales_orders WHERE status IS NULL
    UNION ALL
    SELECT order_id, 'total_amount' AS column_name FROM sales_orders WHERE total_amount IS NULL
) GROUP BY column_name, order_id
UNION ALL
SELECT 'duplicate_key', 'order_id', order_id, CAST(count(*) AS BIGINT) FROM sales_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'foreign_key', 'customer_id', order_id, CAST(count(*) AS BIGINT) FROM sales_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'foreign_key', 'sales_rep_id', order_id, CAST(count(*) AS BIGINT) FROM sales_orders
WHERE sales_rep_id IS NOT NULL AND sales_rep_id NOT IN (SELECT sales_rep_id FROM sales_reps WHERE sales_rep_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'foreign_key', 'branch_id', order_id, CAST(count(*) AS BIGINT) FROM sales_orders
WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'too_long', 'status', order_id, CAST(count(*) AS BIGINT) FROM sales_orders WHERE length(status) > 30 GROUP BY order_id
