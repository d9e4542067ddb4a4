-- How many customers of each first-purchase month buy again, month by month.
WITH current_orders AS (
    SELECT * FROM (SELECT DISTINCT * FROM sales_orders)
    QUALIFY created_at = max(created_at) OVER (PARTITION BY order_id)
        AND count(*) OVER (PARTITION BY order_id, created_at) = 1
),
lines AS (
    SELECT * FROM order_items
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY order_item_id) = 1
),
purchases AS (
    SELECT o.customer_id, o.order_id, date_trunc('month', o.order_date) AS purchase_month,
           sum(l.quantity * l.unit_price) AS sales
    FROM current_orders o JOIN lines l ON l.order_id = o.order_id
    WHERE o.status IN ('Completed', 'Pending') AND o.customer_id IN (SELECT customer_id FROM customers)
    GROUP BY ALL
),
cohorts AS (
    SELECT customer_id, min(purchase_month) AS cohort FROM purchases GROUP BY ALL
),
sizes AS (
    SELECT cohort, count(*) AS cohort_customers FROM cohorts GROUP BY ALL
)
SELECT CAST(cohort AS DATE) AS cohort_month,
       CAST(date_diff('month', cohort, purchase_month) AS INTEGER) AS months_since,
       cohort_customers, count(DISTINCT customer_id) AS active_customers, count(*) AS total_orders,
       CAST(sum(sales) AS DECIMAL(38, 2)) AS gross_sales
FROM purchases JOIN cohorts USING (customer_id) JOIN sizes USING (cohort)
GROUP BY ALL
