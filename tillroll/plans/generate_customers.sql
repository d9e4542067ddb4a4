-- Numbered seed customers, as many as the customers table, stamped with its newest load time.
SELECT CAST(k AS BIGINT) AS customer_id,
       'Customer ' || k AS customer_name,
       'customer' || k || '@example.com' AS email,
       (SELECT max(created_at) FROM customers) AS created_at
FROM range(1, (SELECT count(*) FROM customers) + 1) AS t(k)
