SELECT * FROM silver_customers
