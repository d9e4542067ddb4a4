-- Seed orders cycling customers, reps, branches, days, statuses and amounts by the order
-- number; as many as the order feed's rows, seeded at its newest load time.
WITH params AS (
    SELECT count(*) AS n, max(created_at) AS as_of FROM sales_orders
)
SELECT CAST(k AS BIGINT) AS order_id,
       CAST((k - 1) % 1000 + 1 AS BIGINT) AS customer_id,
       CAST((k - 1) % 8 + 1 AS BIGINT) AS sales_rep_id,
       CAST((k - 1) % 5 + 1 AS BIGINT) AS branch_id,
       p.as_of - to_days(CAST(k % 365 AS INTEGER)) AS order_date,
       CASE WHEN k % 10 = 0 THEN 'Cancelled' WHEN k % 5 = 0 THEN 'Pending' ELSE 'Completed' END AS status,
       CAST((20 + k % 500) * 1.25 AS DECIMAL(18, 2)) AS total_amount,
       p.as_of AS created_at
FROM params p, range(1, (SELECT n FROM params) + 1) AS t(k)
