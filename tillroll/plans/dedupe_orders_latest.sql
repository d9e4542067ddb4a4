-- One current row per order: its latest version, exact repeats collapsed, ties dropped.
WITH versions AS (
    SELECT DISTINCT * FROM sales_orders
),
current_orders AS (
    SELECT *
    FROM versions
    QUALIFY created_at = max(created_at) OVER (PARTITION BY order_id)
        AND count(*) OVER (PARTITION BY order_id, created_at) = 1
)
SELECT order_id, customer_id, sales_rep_id, branch_id, order_date, status, total_amount, created_at
FROM current_orders
