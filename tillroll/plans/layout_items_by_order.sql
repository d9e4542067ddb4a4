-- Every order line, repeats kept, with its line total.
SELECT *, CAST(quantity * unit_price AS DECIMAL(29, 2)) AS line_total FROM order_items
