-- The stored summary after a refresh of the six calendar months ending on the
-- newest order date, stamped with the newest order load time: rows outside the
-- range unchanged, one row per fresh key inside it, stored keys keep their id,
-- new keys numbered after the largest stored id in key order.
WITH params AS (
    SELECT CAST(date_trunc('month', max(order_date)) - INTERVAL 5 MONTH AS DATE) AS start_date,
           CAST(max(order_date) AS DATE) AS end_date,
           max(created_at) AS run_time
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
           CAST(count(DISTINCT o.order_id) AS INTEGER) AS total_orders,
           CAST(coalesce(sum(l.quantity), 0) AS INTEGER) AS total_items,
           CAST(coalesce(sum(l.quantity * l.unit_price), 0) AS DECIMAL(18, 2)) AS gross_sales
    FROM current_orders o
    JOIN lines l ON l.order_id = o.order_id
    CROSS JOIN params p
    WHERE o.status IN ('Completed', 'Pending')
      AND CAST(o.order_date AS DATE) BETWEEN p.start_date AND p.end_date
      AND o.branch_id IN (SELECT branch_id FROM branches)
      AND o.sales_rep_id IN (SELECT sales_rep_id FROM sales_reps)
    GROUP BY 1, 2, 3
),
matched AS (
    SELECT f.*, s.summary_id
    FROM fresh f
    LEFT JOIN daily_sales_summary s
      ON s.report_date = f.report_date AND s.branch_id = f.branch_id AND s.sales_rep_id = f.sales_rep_id
)
SELECT s.summary_id, s.report_date, s.branch_id, s.sales_rep_id,
       s.total_orders, s.total_items, s.gross_sales, s.refreshed_at
FROM daily_sales_summary s CROSS JOIN params p
WHERE s.report_date NOT BETWEEN p.start_date AND p.end_date
UNION ALL
SELECT coalesce(m.summary_id,
                (SELECT max(summary_id) FROM daily_sales_summary)
                + row_number() OVER (PARTITION BY m.summary_id IS NULL
                                     ORDER BY m.report_date, m.branch_id, m.sales_rep_id)) AS summary_id,
       m.report_date, m.branch_id, m.sales_rep_id, m.total_orders, m.total_items, m.gross_sales,
       p.run_time AS refreshed_at
FROM matched m CROSS JOIN params p
