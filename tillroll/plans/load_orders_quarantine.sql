-- Orders a quarantine load accepts: valid rows, exact repeats once, each order's latest version.
WITH valid_orders AS (
    SELECT DISTINCT o.*
    FROM sales_orders o
    WHERE o.customer_id IS NOT NULL AND o.sales_rep_id IS NOT NULL AND o.branch_id IS NOT NULL
      AND o.order_date IS NOT NULL AND o.status IS NOT NULL AND o.total_amount IS NOT NULL
      AND length(o.status) <= 30
      AND o.customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
      AND o.sales_rep_id IN (SELECT sales_rep_id FROM sales_reps WHERE sales_rep_id IS NOT NULL)
      AND o.branch_id IN (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL)
),
accepted_orders AS (
    SELECT *
    FROM valid_orders
    QUALIFY created_at = max(created_at) OVER (PARTITION BY order_id)
        AND count(*) OVER (PARTITION BY order_id, created_at) = 1
)
SELECT order_id, customer_id, sales_rep_id, branch_id, order_date, status, total_amount, created_at
FROM accepted_orders
