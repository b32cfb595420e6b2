, bought AS (
  SELECT c.CustomerID_BK AS customer_id, max(d.Date) AS last_order, count(*) AS orders, sum(f.Revenue) AS revenue
  FROM fact_sales f JOIN dim_customer c USING (CustomerKey) LEFT JOIN dim_date d USING (DateKey)
  GROUP BY 1
)
SELECT customer_id, last_order, orders, revenue,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY last_order NULLS FIRST) - 1) / count(*) OVER ()) AS INTEGER) AS recency,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY orders) - 1) / count(*) OVER ()) AS INTEGER) AS frequency,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY revenue) - 1) / count(*) OVER ()) AS INTEGER) AS monetary
FROM bought
