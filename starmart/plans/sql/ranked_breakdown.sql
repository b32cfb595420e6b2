SELECT CAST(row_number() OVER (ORDER BY value DESC, label) AS INTEGER) AS rank, label, value, orders
FROM (
  SELECT City AS label, CAST(count(*) AS DECIMAL(28,2)) AS value, CAST(count(*) AS BIGINT) AS orders
  FROM analytics_facts WHERE City IS NOT NULL GROUP BY City
) g
