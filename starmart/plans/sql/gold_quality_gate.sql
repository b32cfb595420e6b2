SELECT 'check_not_null' AS "check",
       CAST(count(*) FILTER (WHERE CustomerKey IS NULL OR ProductKey IS NULL OR Revenue IS NULL) AS BIGINT) AS violations,
       count(*) FILTER (WHERE CustomerKey IS NULL OR ProductKey IS NULL OR Revenue IS NULL) = 0 AS passed
FROM fact_sales
UNION ALL
SELECT 'check_positive', CAST(count(*) FILTER (WHERE Revenue <= 0) AS BIGINT),
       count(*) FILTER (WHERE Revenue <= 0) = 0
FROM fact_sales
UNION ALL
SELECT 'check_unique', CAST(count(*) - count(DISTINCT ProductKey) - max(CASE WHEN ProductKey IS NULL THEN 1 ELSE 0 END) AS BIGINT),
       count(*) - count(DISTINCT ProductKey) - max(CASE WHEN ProductKey IS NULL THEN 1 ELSE 0 END) = 0
FROM dim_product
