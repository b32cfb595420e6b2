SELECT CAST(row_number() OVER (ORDER BY value DESC, label) AS INTEGER) AS rank, label, value, orders
FROM (
  SELECT Category AS label, CAST(sum(Revenue) AS DECIMAL(28,2)) AS value, CAST(count(*) AS BIGINT) AS orders
  FROM analytics_facts WHERE Category IS NOT NULL GROUP BY Category
) g
