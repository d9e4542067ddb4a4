-- Violations of a load of branches, sales reps and customers.
SELECT 'branches' AS table_name, 'not_null' AS rule, 'branch_id' AS column_name, CAST(branch_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM branches WHERE branch_id IS NULL GROUP BY branch_id
UNION ALL
SELECT 'branches' AS table_name, 'not_null' AS rule, 'branch_name' AS column_name, CAST(branch_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM branches WHERE branch_name IS NULL GROUP BY branch_id
UNION ALL
SELECT 'branches' AS table_name, 'not_null' AS rule, 'created_at' AS column_name, CAST(branch_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM branches WHERE created_at IS NULL GROUP BY branch_id
UNION ALL
SELECT 'branches', 'duplicate_key', 'branch_id', CAST(branch_id AS BIGINT), CAST(count(*) AS BIGINT) FROM branches GROUP BY branch_id HAVING count(*) > 1
UNION ALL
SELECT 'branches', 'too_long', 'branch_name', CAST(branch_id AS BIGINT), CAST(count(*) AS BIGINT) FROM branches WHERE length(branch_name) > 100 GROUP BY branch_id
UNION ALL
SELECT 'branches', 'too_long', 'city', CAST(branch_id AS BIGINT), CAST(count(*) AS BIGINT) FROM branches WHERE length(city) > 100 GROUP BY branch_id
UNION ALL
SELECT 'sales_reps' AS table_name, 'not_null' AS rule, 'sales_rep_id' AS column_name, CAST(sales_rep_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM sales_reps WHERE sales_rep_id IS NULL GROUP BY sales_rep_id
UNION ALL
SELECT 'sales_reps' AS table_name, 'not_null' AS rule, 'rep_name' AS column_name, CAST(sales_rep_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM sales_reps WHERE rep_name IS NULL GROUP BY sales_rep_id
UNION ALL
SELECT 'sales_reps' AS table_name, 'not_null' AS rule, 'branch_id' AS column_name, CAST(sales_rep_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM sales_reps WHERE branch_id IS NULL GROUP BY sales_rep_id
UNION ALL
SELECT 'sales_reps' AS table_name, 'not_null' AS rule, 'created_at' AS column_name, CAST(sales_rep_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM sales_reps WHERE created_at IS NULL GROUP BY sales_rep_id
UNION ALL
SELECT 'sales_reps', 'duplicate_key', 'sales_rep_id', CAST(sales_rep_id AS BIGINT), CAST(count(*) AS BIGINT) FROM sales_reps GROUP BY sales_rep_id HAVING count(*) > 1
UNION ALL
SELECT 'sales_reps', 'too_long', 'rep_name', CAST(sales_rep_id AS BIGINT), CAST(count(*) AS BIGINT) FROM sales_reps WHERE length(rep_name) > 100 GROUP BY sales_rep_id
UNION ALL
SELECT 'sales_reps', 'too_long', 'email', CAST(sales_rep_id AS BIGINT), CAST(count(*) AS BIGINT) FROM sales_reps WHERE length(email) > 255 GROUP BY sales_rep_id
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, 'customer_id' AS column_name, CAST(customer_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM customers WHERE customer_id IS NULL GROUP BY customer_id
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, 'customer_name' AS column_name, CAST(customer_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM customers WHERE customer_name IS NULL GROUP BY customer_id
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, 'created_at' AS column_name, CAST(customer_id AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS row_count FROM customers WHERE created_at IS NULL GROUP BY customer_id
UNION ALL
SELECT 'customers', 'duplicate_key', 'customer_id', CAST(customer_id AS BIGINT), CAST(count(*) AS BIGINT) FROM customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'customers', 'too_long', 'customer_name', CAST(customer_id AS BIGINT), CAST(count(*) AS BIGINT) FROM customers WHERE length(customer_name) > 100 GROUP BY customer_id
UNION ALL
SELECT 'customers', 'too_long', 'email', CAST(customer_id AS BIGINT), CAST(count(*) AS BIGINT) FROM customers WHERE length(email) > 255 GROUP BY customer_id
UNION ALL
SELECT 'sales_reps', 'foreign_key', 'branch_id', CAST(sales_rep_id AS BIGINT), CAST(count(*) AS BIGINT) FROM sales_reps
WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL) GROUP BY sales_rep_id
