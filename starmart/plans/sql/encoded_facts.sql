SELECT coalesce(y.code, -1) AS year_code, CAST(coalesce(a.Month, 0) AS INTEGER) AS month,
       coalesce(cat.code, -1) AS category_code, coalesce(br.code, -1) AS brand_code,
       coalesce(pay.code, -1) AS payment_code, coalesce(g.code, -1) AS gender_code,
       coalesce(st.code, -1) AS status_code, coalesce(ci.code, -1) AS city_code,
       coalesce(cu.code, -1) AS customer_code, coalesce(pr.code, -1) AS product_code,
       CAST(greatest(coalesce(round_even(a.Revenue * 100, 0), 0), 0) AS BIGINT) AS revenue_pence,
       CAST(greatest(coalesce(round_even(a.Profit * 100, 0), 0), 0) AS BIGINT) AS profit_pence,
       CAST(coalesce(a.Quantity, 0) AS INTEGER) AS quantity
FROM analytics_facts a
LEFT JOIN (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code
           FROM (SELECT DISTINCT Year AS v FROM analytics_facts WHERE Year IS NOT NULL)) y ON a.Year = y.v
LEFT JOIN (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code
           FROM (SELECT DISTINCT Category AS v FROM analytics_facts WHERE Category IS NOT NULL)) cat ON a.Category = cat.v
LEFT JOIN (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code
           FROM (SELECT DISTINCT Brand AS v FROM analytics_facts WHERE Brand IS NOT NULL)) br ON a.Brand = br.v
LEFT JOIN (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code
           FROM (SELECT DISTINCT PaymentMethod AS v FROM analytics_facts WHERE PaymentMethod IS NOT NULL)) pay
  ON a.PaymentMethod = pay.v
LEFT JOIN (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code
           FROM (SELECT DISTINCT Gender AS v FROM analytics_facts WHERE Gender IS NOT NULL)) g ON a.Gender = g.v
LEFT JOIN (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code
           FROM (SELECT DISTINCT Status AS v FROM analytics_facts WHERE Status IS NOT NULL)) st ON a.Status = st.v
LEFT JOIN (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code
           FROM (SELECT DISTINCT City AS v FROM analytics_facts WHERE City IS NOT NULL)) ci ON a.City = ci.v
LEFT JOIN (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code
           FROM (SELECT DISTINCT CustomerKey AS v FROM analytics_facts WHERE CustomerKey IS NOT NULL)) cu
  ON a.CustomerKey = cu.v
LEFT JOIN (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS BIGINT) AS code
           FROM (SELECT DISTINCT ProductKey AS v FROM analytics_facts WHERE ProductKey IS NOT NULL)) pr
  ON a.ProductKey = pr.v
