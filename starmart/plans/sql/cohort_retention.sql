, dated AS (
  SELECT f.CustomerKey, date_trunc('month', d.Date) AS month, f.Revenue FROM fact_sales f JOIN dim_date d USING (DateKey)
),
firsts AS (SELECT CustomerKey, min(month) AS cohort FROM dated GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT CustomerKey) AS customers, 100.0 * count(DISTINCT CustomerKey) / cohort_size AS retention,
       sum(Revenue) AS revenue
FROM dated JOIN firsts USING (CustomerKey) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size
