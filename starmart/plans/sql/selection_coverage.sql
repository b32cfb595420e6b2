SELECT selected, total,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST(selected AS DOUBLE) * 100.0 / CAST(total AS DOUBLE) END AS pct
FROM (
  SELECT CAST(count(*) FILTER (WHERE PaymentMethod = 'Credit Card') AS BIGINT) AS selected,
         CAST(count(*) AS BIGINT) AS total
  FROM analytics_facts
) t
