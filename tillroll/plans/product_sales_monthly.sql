-- Orders, units and sales of every product per branch and month, ranked by sales.
WITH current_orders AS (
    SELECT * FROM (SELECT DISTINCT * FROM sales_orders)
    QUALIFY created_at = max(created_at) OVER (PARTITION BY order_id)
        AND count(*) OVER (PARTITION BY order_id, created_at) = 1
),
lines AS (
    SELECT * FROM order_items
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY order_item_id) = 1
),
products AS (
    SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS sales_month, o.branch_id, l.product_name,
           count(DISTINCT o.order_id) AS total_orders,
           CAST(sum(l.quantity) AS BIGINT) AS total_items,
           CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38, 2)) AS gross_sales
    FROM current_orders o JOIN lines l ON l.order_id = o.order_id
    WHERE o.status IN ('Completed', 'Pending')
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY sales_month, branch_id ORDER BY gross_sales DESC NULLS LAST) AS sales_rank
FROM products
