SELECT CAST(row_number() OVER (ORDER BY value DESC, customer_key) AS INTEGER) AS rank, customer_key,
       coalesce(name, 'Customer ' || CAST(customer_key AS VARCHAR)) AS label, value, orders
FROM (
  SELECT CustomerKey AS customer_key, max(CustomerName) AS name,
         CAST(sum(Revenue) AS DECIMAL(28,2)) AS value, CAST(count(*) AS BIGINT) AS orders
  FROM analytics_facts GROUP BY CustomerKey
) g
ORDER BY rank LIMIT 10
