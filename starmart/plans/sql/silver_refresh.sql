SELECT 'silver_customers' AS "table", CAST(count(*) AS BIGINT) AS rows FROM silver_customers
UNION ALL SELECT 'silver_products', CAST(count(*) AS BIGINT) FROM silver_products
UNION ALL SELECT 'silver_orders', CAST(count(*) AS BIGINT) FROM silver_orders
