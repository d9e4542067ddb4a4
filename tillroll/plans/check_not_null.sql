-- Required columns holding nulls, with the number of rows holding a null there.
SELECT table_name, column_name, CAST(null_rows AS BIGINT) AS null_rows FROM (
    SELECT 'branches' AS table_name, 'branch_id' AS column_name, count(*) FILTER (WHERE branch_id IS NULL) AS null_rows FROM branches
    UNION ALL
    SELECT 'branches' AS table_name, 'branch_name' AS column_name, count(*) FILTER (WHERE branch_name IS NULL) AS null_rows FROM branches
    UNION ALL
    SELECT 'branches' AS table_name, 'created_at' AS column_name, count(*) FILTER (WHERE created_at IS NULL) AS null_rows FROM branches
    UNION ALL
    SELECT 'sales_reps' AS table_name, 'sales_rep_id' AS column_name, count(*) FILTER (WHERE sales_rep_id IS NULL) AS null_rows FROM sales_reps
    UNION ALL
    SELECT 'sales_reps' AS table_name, 'rep_name' AS column_name, count(*) FILTER (WHERE rep_name IS NULL) AS null_rows FROM sales_reps
    UNION ALL
    SELECT 'sales_reps' AS table_name, 'branch_id' AS column_name, count(*) FILTER (WHERE branch_id IS NULL) AS null_rows FROM sales_reps
    UNION ALL
    SELECT 'sales_reps' AS table_name, 'created_at' AS column_name, count(*) FILTER (WHERE created_at IS NULL) AS null_rows FROM sales_reps
    UNION ALL
    SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM customers
    UNION ALL
    SELECT 'customers' AS table_name, 'customer_name' AS column_name, count(*) FILTER (WHERE customer_name IS NULL) AS null_rows FROM customers
    UNION ALL
    SELECT 'customers' AS table_name, 'created_at' AS column_name, count(*) FILTER (WHERE created_at IS NULL) AS null_rows FROM customers
    UNION ALL
    SELECT 'sales_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM sales_orders
    UNION ALL
    SELECT 'sales_orders' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM sales_orders
    UNION ALL
    SELECT 'sales_orders' AS table_name, 'sales_rep_id' AS column_name, count(*) FILTER (WHERE sales_rep_id IS NULL) AS null_rows FROM sales_orders
    UNION ALL
    SELECT 'sales_orders' AS table_name, 'branch_id' AS column_name, count(*) FILTER (WHERE branch_id IS NULL) AS null_rows FROM sales_orders
    UNION ALL
    SELECT 'sales_orders' AS table_name, 'order_date' AS column_name, count(*) FILTER (WHERE order_date IS NULL) AS null_rows FROM sales_orders
    UNION ALL
    SELECT 'sales_orders' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_rows FROM sales_orders
    UNION ALL
    SELECT 'sales_orders' AS table_name, 'total_amount' AS column_name, count(*) FILTER (WHERE total_amount IS NULL) AS null_rows FROM sales_orders
    UNION ALL
    SELECT 'sales_orders' AS table_name, 'created_at' AS column_name, count(*) FILTER (WHERE created_at IS NULL) AS null_rows FROM sales_orders
    UNION ALL
    SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) FILTER (WHERE order_item_id IS NULL) AS null_rows FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS null_rows FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS null_rows FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL) AS null_rows FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'created_at' AS column_name, count(*) FILTER (WHERE created_at IS NULL) AS null_rows FROM order_items
    UNION ALL
    SELECT 'daily_sales_summary' AS table_name, 'summary_id' AS column_name, count(*) FILTER (WHERE summary_id IS NULL) AS null_rows FROM daily_sales_summary
    UNION ALL
    SELECT 'daily_sales_summary' AS table_name, 'report_date' AS column_name, count(*) FILTER (WHERE report_date IS NULL) AS null_rows FROM daily_sales_summary
    UNION ALL
    SELECT 'daily_sales_summary' AS table_name, 'branch_id' AS column_name, count(*) FILTER (WHERE branch_id IS NULL) AS null_rows FROM daily_sales_summary
    UNION ALL
    SELECT 'daily_sales_summary' AS table_name, 'sales_rep_id' AS column_name, count(*) FILTER (WHERE sales_rep_id IS NULL) AS null_rows FROM daily_sales_summary
    UNION ALL
    SELECT 'daily_sales_summary' AS table_name, 'total_orders' AS column_name, count(*) FILTER (WHERE total_orders IS NULL) AS null_rows FROM daily_sales_summary
    UNION ALL
    SELECT 'daily_sales_summary' AS table_name, 'total_items' AS column_name, count(*) FILTER (WHERE total_items IS NULL) AS null_rows FROM daily_sales_summary
    UNION ALL
    SELECT 'daily_sales_summary' AS table_name, 'gross_sales' AS column_name, count(*) FILTER (WHERE gross_sales IS NULL) AS null_rows FROM daily_sales_summary
    UNION ALL
    SELECT 'daily_sales_summary' AS table_name, 'refreshed_at' AS column_name, count(*) FILTER (WHERE refreshed_at IS NULL) AS null_rows FROM daily_sales_summary
) WHERE null_rows > 0
