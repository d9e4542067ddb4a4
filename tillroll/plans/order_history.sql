-- Every version of every order with the time at which the next one came; times with differing rows give none.
WITH versions AS (
    SELECT DISTINCT * FROM sales_orders
),
times AS (
    SELECT order_id, created_at, count(*) AS differing,
           lead(created_at) OVER (PARTITION BY order_id ORDER BY created_at) AS valid_to
    FROM versions
    GROUP BY order_id, created_at
)
SELECT v.order_id, v.customer_id, v.sales_rep_id, v.branch_id, v.order_date, v.status, v.total_amount, v.created_at,
       t.valid_to
FROM versions v JOIN times t ON t.order_id = v.order_id AND t.created_at = v.created_at
WHERE t.differing = 1
