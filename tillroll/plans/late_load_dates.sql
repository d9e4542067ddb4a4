-- Summary dates with order or line rows loaded after the date was last refreshed.
WITH last AS (
    SELECT report_date, max(refreshed_at) AS last_refreshed_at
    FROM daily_sales_summary GROUP BY report_date
),
late_orders AS (
    SELECT CAST(o.order_date AS DATE) AS report_date, count(*) AS late_order_rows
    FROM sales_orders o
    JOIN last ON last.report_date = CAST(o.order_date AS DATE)
    WHERE o.created_at > last.last_refreshed_at
    GROUP BY 1
),
order_dates AS (
    SELECT DISTINCT order_id, CAST(order_date AS DATE) AS report_date FROM sales_orders
),
late_items AS (
    SELECT d.report_date, count(*) AS late_item_rows
    FROM order_items i
    JOIN order_dates d ON d.order_id = i.order_id
    JOIN last ON last.report_date = d.report_date
    WHERE i.created_at > last.last_refreshed_at
    GROUP BY 1
)
SELECT last.report_date, last.last_refreshed_at,
       CAST(coalesce(o.late_order_rows, 0) AS BIGINT) AS late_order_rows,
       CAST(coalesce(i.late_item_rows, 0) AS BIGINT) AS late_item_rows
FROM last
LEFT JOIN late_orders o ON o.report_date = last.report_date
LEFT JOIN late_items i ON i.report_date = last.report_date
WHERE coalesce(o.late_order_rows, 0) + coalesce(i.late_item_rows, 0) > 0
