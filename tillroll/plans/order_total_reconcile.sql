-- Current orders with lines whose header total is missing or differs from the sum of the lines.
WITH versions AS (
    SELECT DISTINCT * FROM sales_orders
),
current_orders AS (
    SELECT *
    FROM versions
    QUALIFY created_at = max(created_at) OVER (PARTITION BY order_id)
        AND count(*) OVER (PARTITION BY order_id, created_at) = 1
),
lines AS (
    SELECT * FROM order_items
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY order_item_id) = 1
),
totals AS (
    SELECT order_id, CAST(sum(quantity * unit_price) AS DECIMAL(38, 2)) AS lines_total
    FROM lines GROUP BY order_id
)
SELECT o.order_id, o.total_amount, t.lines_total,
       CAST(o.total_amount - t.lines_total AS DECIMAL(38, 2)) AS difference
FROM current_orders o
JOIN totals t ON t.order_id = o.order_id
WHERE o.total_amount IS NULL OR t.lines_total IS NULL OR o.total_amount <> t.lines_total
