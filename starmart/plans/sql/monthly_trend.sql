SELECT make_date(Year, Month, 1) AS month_start, CAST(sum(Revenue) AS DECIMAL(28,2)) AS value,
       CAST(count(*) AS BIGINT) AS orders
FROM analytics_facts WHERE Year IS NOT NULL AND Month IS NOT NULL
GROUP BY Year, Month ORDER BY month_start
