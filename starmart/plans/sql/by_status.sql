SELECT CAST(row_number() OVER (ORDER BY orders DESC, label) AS INTEGER) AS rank, label, orders,
       CAST(orders AS DOUBLE) * 100.0 / CAST((SELECT count(*) FROM analytics_facts) AS DOUBLE) AS pct
FROM (
  SELECT Status AS label, CAST(count(*) AS BIGINT) AS orders
  FROM analytics_facts WHERE Status IS NOT NULL GROUP BY Status
) g
