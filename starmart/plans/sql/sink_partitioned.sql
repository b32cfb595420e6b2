SELECT Year, Month, CAST(count(*) AS BIGINT) AS rows FROM analytics_facts GROUP BY Year, Month
