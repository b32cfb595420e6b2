SELECT a.* FROM analytics_facts a
JOIN (SELECT City FROM analytics_facts WHERE City IS NOT NULL GROUP BY City
      ORDER BY count(*) DESC, City LIMIT 1) busiest
  ON lower(a.City) = lower(busiest.City)
