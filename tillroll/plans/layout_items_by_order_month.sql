-- Every order line, repeats kept, with the month of its order's current version.
WITH versions AS (
    SELECT DISTINCT * FROM sales_orders
),
current_orders AS (
    SELECT *
    FROM versions
    QUALIFY created_at = max(created_at) OVER (PARTITION BY order_id)
        AND count(*) OVER (PARTITION BY order_id, created_at) = 1
)
SELECT i.*, CAST(date_trunc('month', o.order_date) AS DATE) AS order_month
FROM order_items i
LEFT JOIN current_orders o ON o.order_id = i.order_id
