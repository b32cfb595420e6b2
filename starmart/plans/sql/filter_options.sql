SELECT filter, value,
       CAST(row_number() OVER (PARTITION BY filter ORDER BY num NULLS LAST, value) AS INTEGER) AS position
FROM (
  SELECT DISTINCT 'year' AS filter, CAST(Year AS VARCHAR) AS value, CAST(Year AS BIGINT) AS num
    FROM analytics_facts WHERE Year IS NOT NULL
  UNION ALL SELECT DISTINCT 'category', Category, NULL FROM analytics_facts WHERE Category IS NOT NULL
  UNION ALL SELECT DISTINCT 'brand', Brand, NULL FROM analytics_facts WHERE Brand IS NOT NULL
  UNION ALL SELECT DISTINCT 'payment', PaymentMethod, NULL FROM analytics_facts WHERE PaymentMethod IS NOT NULL
  UNION ALL SELECT DISTINCT 'gender', Gender, NULL FROM analytics_facts WHERE Gender IS NOT NULL
  UNION ALL SELECT DISTINCT 'status', Status, NULL FROM analytics_facts WHERE Status IS NOT NULL
  UNION ALL SELECT DISTINCT 'city', City, NULL FROM analytics_facts WHERE City IS NOT NULL
  UNION ALL SELECT 'month', m, CAST(i AS BIGINT) FROM (VALUES
    ('January', 1), ('February', 2), ('March', 3), ('April', 4), ('May', 5), ('June', 6), ('July', 7),
    ('August', 8), ('September', 9), ('October', 10), ('November', 11), ('December', 12)) months(m, i)
) o
