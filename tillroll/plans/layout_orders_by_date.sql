-- Every order row, repeats and versions kept, with its calendar order day.
SELECT *, CAST(order_date AS DATE) AS order_day FROM sales_orders
