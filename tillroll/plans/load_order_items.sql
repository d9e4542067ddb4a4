-- Violations of the line feed loaded as one batch into an empty lines table.
SELECT 'not_null' AS rule, column_name, order_item_id, CAST(count(*) AS BIGINT) AS row_count FROM (
    SELECT order_item_id, 'order_id' AS column_name FROM order_items WHERE order_id IS NULL
    UNION ALL
    SELECT order_item_id, 'product_name' AS column_name FROM order_items WHERE product_name IS NULL
    UNION ALL
    SELECT order_item_id, 'quantity' AS column_name FROM order_items WHERE quantity IS NULL
    UNION ALL
    SELECT order_item_id, 'unit_price' AS column_name FROM order_items WHERE unit_price IS NULL
) GROUP BY column_name, order_item_id
UNION ALL
SELECT 'duplicate_key', 'order_item_id', order_item_id, CAST(count(*) AS BIGINT) FROM order_items GROUP BY order_item_id HAVING count(*) > 1
UNION ALL
SELECT 'foreign_key', 'order_id', order_item_id, CAST(count(*) AS BIGINT) FROM order_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL) GROUP BY order_item_id
UNION ALL
SELECT 'too_long', 'product_name', order_item_id, CAST(count(*) AS BIGINT) FROM order_items WHERE length(product_name) > 200 GROUP BY order_item_id
