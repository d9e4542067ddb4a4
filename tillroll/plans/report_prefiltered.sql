-- Raw six-month report with the distinct order lines behind each row, as of
-- the latest order load time.
WITH params AS (
    SELECT max(created_at) AS as_of FROM sales_orders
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
),
facts AS (
    SELECT o.order_id, l.order_item_id, o.branch_id, o.sales_rep_id,
           CAST(o.order_date AS DATE) AS report_date,
           l.quantity, l.quantity * l.unit_price AS line_total
    FROM current_orders o
    JOIN lines l ON l.order_id = o.order_id
    CROSS JOIN params p
    WHERE o.status IN ('Completed', 'Pending')
      AND o.order_date >= p.as_of - INTERVAL 6 MONTH
)
SELECT b.branch_name,
       r.rep_name,
       f.report_date,
       CAST(count(DISTINCT f.order_item_id) AS BIGINT) AS order_item_rows,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS total_orders,
       CAST(sum(f.quantity) AS BIGINT) AS total_items,
       CAST(sum(f.line_total) AS DECIMAL(38, 2)) AS gross_sales
FROM facts f
JOIN sales_reps r ON r.sales_rep_id = f.sales_rep_id
JOIN branches b ON b.branch_id = f.branch_id
GROUP BY b.branch_name, r.rep_name, f.report_date
ORDER BY report_date DESC, gross_sales DESC
