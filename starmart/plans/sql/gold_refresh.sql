SELECT 'dim_customer' AS "table", CAST(count(*) AS BIGINT) AS rows FROM dim_customer
UNION ALL SELECT 'dim_product', CAST(count(*) AS BIGINT) FROM dim_product
UNION ALL SELECT 'dim_date', CAST(count(*) AS BIGINT) FROM dim_date
UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM fact_sales
