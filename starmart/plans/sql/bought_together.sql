, buys AS (SELECT DISTINCT CustomerKey, ProductKey FROM fact_sales),
buyers AS (SELECT ProductKey, count(*) AS n FROM buys GROUP BY 1),
pairs AS (
  SELECT a.ProductKey AS a, b.ProductKey AS b, count(*) AS n
  FROM buys a JOIN buys b ON a.CustomerKey = b.CustomerKey AND a.ProductKey <> b.ProductKey
  GROUP BY ALL HAVING count(*) >= 2
),
ranked AS (
  SELECT p.ProductID_BK AS ProductID, o.ProductID_BK AS other_ProductID, pairs.n AS "both",
         pairs.n / CAST(x.n + y.n - pairs.n AS DOUBLE) AS likeness
  FROM pairs JOIN buyers x ON a = x.ProductKey JOIN buyers y ON b = y.ProductKey
  JOIN dim_product p ON a = p.ProductKey JOIN dim_product o ON b = o.ProductKey
)
SELECT ProductID, CAST(row_number() OVER (PARTITION BY ProductID ORDER BY likeness DESC, other_ProductID) AS INTEGER) AS position,
       other_ProductID, "both", likeness
FROM ranked QUALIFY position <= 10
