SELECT 'orders_customer' AS "check", CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE c.CustomerID IS NULL) AS BIGINT) AS orphans,
       count(*) FILTER (WHERE c.CustomerID IS NULL) = 0 AS passed
FROM silver_orders o LEFT JOIN silver_customers c ON o.CustomerID = c.CustomerID
UNION ALL
SELECT 'orders_product', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE p.ProductID IS NULL) AS BIGINT),
       count(*) FILTER (WHERE p.ProductID IS NULL) = 0
FROM silver_orders o LEFT JOIN silver_products p ON o.ProductID = p.ProductID
