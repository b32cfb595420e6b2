SELECT revenue, profit, quantity, orders, customers, products, cities,
       CASE WHEN orders = 0 THEN 0.0 ELSE CAST(revenue AS DOUBLE) / CAST(orders AS DOUBLE) END AS aov,
       CASE WHEN revenue = 0 THEN 0.0 ELSE CAST(profit AS DOUBLE) * 100.0 / CAST(revenue AS DOUBLE) END AS margin
FROM (
  SELECT CAST(coalesce(sum(Revenue), 0) AS DECIMAL(28,2)) AS revenue,
         CAST(coalesce(sum(Profit), 0) AS DECIMAL(28,2)) AS profit,
         CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS quantity,
         CAST(count(*) AS BIGINT) AS orders,
         CAST(count(DISTINCT CustomerKey) AS BIGINT) AS customers,
         CAST(count(DISTINCT ProductKey) AS BIGINT) AS products,
         CAST(count(DISTINCT City) AS BIGINT) AS cities
  FROM analytics_facts
) t
