SELECT 'silver_customers' AS "table", CAST(count(*) AS BIGINT) AS rows FROM silver_customers
UNION ALL SELECT 'silver_products', CAST(count(*) AS BIGINT) FROM silver_products
UNION ALL SELECT 'silver_orders', CAST(count(*) AS BIGINT) FROM silver_orders
UNION ALL SELECT 'dim_customer', CAST(count(*) AS BIGINT) FROM dim_customer
UNION ALL SELECT 'dim_product', CAST(count(*) AS BIGINT) FROM dim_product
UNION ALL SELECT 'dim_date', CAST(count(*) AS BIGINT) FROM dim_date
UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM fact_sales
UNION ALL SELECT 'analytics_facts', CAST(count(*) AS BIGINT) FROM analytics_facts
