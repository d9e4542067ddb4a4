-- Daily orders, units and gross sales per branch id and rep id over the six
-- calendar months ending on the newest order date.
WITH params AS (
    SELECT CAST(date_trunc('month', max(order_date)) - INTERVAL 5 MONTH AS DATE) AS start_date,
           CAST(max(order_date) AS DATE) AS end_date
    FROM sales_orders
),
versions AS (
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
)
SELECT CAST(o.order_date AS DATE) AS report_date,
       o.branch_id,
       o.sales_rep_id,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
       CAST(sum(l.quantity) AS BIGINT) AS total_items,
       CAST(sum(l.quantity * l.unit_price) AS DECIMAL(38, 2)) AS gross_sales
FROM current_orders o
JOIN lines l ON l.order_id = o.order_id
CROSS JOIN params p
WHERE o.status IN ('Completed', 'Pending')
  AND CAST(o.order_date AS DATE) BETWEEN p.start_date AND p.end_date
GROUP BY 1, 2, 3
