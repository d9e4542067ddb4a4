-- Text values longer than their declared length, in Unicode code points.
SELECT 'customers' AS table_name, 'customer_name' AS column_name, CAST(customer_id AS BIGINT) AS key_value,
       CAST(max(length(customer_name)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count
FROM customers WHERE length(customer_name) > 100 GROUP BY customer_id
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, CAST(customer_id AS BIGINT) AS key_value,
       CAST(max(length(email)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count
FROM customers WHERE length(email) > 255 GROUP BY customer_id
UNION ALL
SELECT 'branches' AS table_name, 'branch_name' AS column_name, CAST(branch_id AS BIGINT) AS key_value,
       CAST(max(length(branch_name)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count
FROM branches WHERE length(branch_name) > 100 GROUP BY branch_id
UNION ALL
SELECT 'branches' AS table_name, 'city' AS column_name, CAST(branch_id AS BIGINT) AS key_value,
       CAST(max(length(city)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count
FROM branches WHERE length(city) > 100 GROUP BY branch_id
UNION ALL
SELECT 'sales_reps' AS table_name, 'rep_name' AS column_name, CAST(sales_rep_id AS BIGINT) AS key_value,
       CAST(max(length(rep_name)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count
FROM sales_reps WHERE length(rep_name) > 100 GROUP BY sales_rep_id
UNION ALL
SELECT 'sales_reps' AS table_name, 'email' AS column_name, CAST(sales_rep_id AS BIGINT) AS key_value,
       CAST(max(length(email)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count
FROM sales_reps WHERE length(email) > 255 GROUP BY sales_rep_id
UNION ALL
SELECT 'sales_orders' AS table_name, 'status' AS column_name, CAST(order_id AS BIGINT) AS key_value,
       CAST(max(length(status)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count
FROM sales_orders WHERE length(status) > 30 GROUP BY order_id
UNION ALL
SELECT 'order_items' AS table_name, 'product_name' AS column_name, CAST(order_item_id AS BIGINT) AS key_value,
       CAST(max(length(product_name)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count
FROM order_items WHERE length(product_name) > 200 GROUP BY order_item_id
