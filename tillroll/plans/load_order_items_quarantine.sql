-- Lines a quarantine load accepts, against the orders the order load accepts.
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
),
valid_lines AS (
    SELECT DISTINCT i.*
    FROM order_items i
    WHERE i.order_id IS NOT NULL AND i.product_name IS NOT NULL
      AND i.quantity IS NOT NULL AND i.unit_price IS NOT NULL
      AND length(i.product_name) <= 200
      AND i.order_id IN (SELECT order_id FROM accepted_orders)
)
SELECT order_item_id, order_id, product_name, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(29, 2)) AS line_total, created_at
FROM valid_lines
QUALIFY count(*) OVER (PARTITION BY order_item_id) = 1
