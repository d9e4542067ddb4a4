-- Order rows per raw status value, and whether the reports count the value.
SELECT status,
       CAST(count(*) AS BIGINT) AS row_count,
       coalesce(status IN ('Completed', 'Pending'), false) AS counted
FROM sales_orders
GROUP BY status
