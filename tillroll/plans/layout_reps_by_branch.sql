-- Every sales rep, unchanged.
SELECT * FROM sales_reps
