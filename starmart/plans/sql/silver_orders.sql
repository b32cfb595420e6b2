SELECT * FROM silver_orders
