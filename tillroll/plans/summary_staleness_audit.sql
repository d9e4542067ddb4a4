-- Stored summary rows of the six calendar months ending on the newest order date,
-- against a fresh computation: missing, extra and stale keys.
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
),
fresh AS (
    SELECT CAST(o.order_date AS DATE) AS report_date, o.branch_id, o.sales_rep_id,
           CAST(count(DISTINCT o.order_id) AS BIGINT) AS total_orders,
           CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS total_items,
           CAST(coalesce(sum(l.quantity * l.unit_price), 0) AS DECIMAL(38, 2)) AS gross_sales
    FROM current_orders o
    JOIN lines l ON l.order_id = o.order_id
    CROSS JOIN params p
    WHERE o.status IN ('Completed', 'Pending')
      AND CAST(o.order_date AS DATE) BETWEEN p.start_date AND p.end_date
      AND o.branch_id IN (SELECT branch_id FROM branches)
      AND o.sales_rep_id IN (SELECT sales_rep_id FROM sales_reps)
    GROUP BY 1, 2, 3
),
stored AS (
    SELECT s.* FROM daily_sales_summary s CROSS JOIN params p
    WHERE s.report_date BETWEEN p.start_date AND p.end_date
)
SELECT coalesce(s.report_date, f.report_date) AS report_date,
       coalesce(s.branch_id, f.branch_id) AS branch_id,
       coalesce(s.sales_rep_id, f.sales_rep_id) AS sales_rep_id,
       CASE WHEN s.summary_id IS NULL THEN 'missing'
            WHEN f.report_date IS NULL THEN 'extra'
            ELSE 'stale' END AS issue,
       s.summary_id,
       s.total_orders AS stored_total_orders,
       s.total_items AS stored_total_items,
       s.gross_sales AS stored_gross_sales,
       f.total_orders AS fresh_total_orders,
       f.total_items AS fresh_total_items,
       f.gross_sales AS fresh_gross_sales
FROM stored s
FULL OUTER JOIN fresh f
  ON s.report_date = f.report_date AND s.branch_id = f.branch_id AND s.sales_rep_id = f.sales_rep_id
WHERE s.summary_id IS NULL OR f.report_date IS NULL
   OR s.total_orders <> f.total_orders OR s.total_items <> f.total_items OR s.gross_sales <> f.gross_sales
