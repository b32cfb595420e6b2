SELECT CAST(row_number() OVER (ORDER BY value DESC, label) AS INTEGER) AS rank, label, value,
       CASE WHEN total = 0 THEN NULL ELSE CAST(value AS DOUBLE) * 100.0 / CAST(total AS DOUBLE) END AS share
FROM (
  SELECT Category AS label, CAST(sum(Revenue) AS DECIMAL(28,2)) AS value
  FROM analytics_facts WHERE Category IS NOT NULL GROUP BY Category
) g, (SELECT CAST(sum(Revenue) AS DECIMAL(28,2)) AS total FROM analytics_facts) t
