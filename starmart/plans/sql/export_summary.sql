SELECT visual, rank, label, revenue_gbp, profit_gbp, quantity, orders FROM (
  SELECT 'brand' AS visual, CAST(row_number() OVER (ORDER BY sum(Revenue) DESC, Brand) AS INTEGER) AS rank,
         Brand AS label, CAST(sum(Revenue) AS DECIMAL(28,2)) AS revenue_gbp,
         CAST(sum(Profit) AS DECIMAL(28,2)) AS profit_gbp, CAST(sum(Quantity) AS BIGINT) AS quantity,
         CAST(count(*) AS BIGINT) AS orders
  FROM analytics_facts WHERE Brand IS NOT NULL GROUP BY Brand
) WHERE rank <= 10
UNION ALL
SELECT 'category', CAST(row_number() OVER (ORDER BY sum(Revenue) DESC, Category) AS INTEGER), Category,
       CAST(sum(Revenue) AS DECIMAL(28,2)), CAST(sum(Profit) AS DECIMAL(28,2)), CAST(sum(Quantity) AS BIGINT),
       CAST(count(*) AS BIGINT)
FROM analytics_facts WHERE Category IS NOT NULL GROUP BY Category
UNION ALL
SELECT * FROM (
  SELECT 'city', CAST(row_number() OVER (ORDER BY sum(Revenue) DESC, City) AS INTEGER) AS rank, City,
         CAST(sum(Revenue) AS DECIMAL(28,2)), CAST(sum(Profit) AS DECIMAL(28,2)), CAST(sum(Quantity) AS BIGINT),
         CAST(count(*) AS BIGINT)
  FROM analytics_facts WHERE City IS NOT NULL GROUP BY City
) WHERE rank <= 10
UNION ALL
SELECT 'gender', CAST(row_number() OVER (ORDER BY sum(Revenue) DESC, Gender) AS INTEGER), Gender,
       CAST(sum(Revenue) AS DECIMAL(28,2)), CAST(sum(Profit) AS DECIMAL(28,2)), CAST(sum(Quantity) AS BIGINT),
       CAST(count(*) AS BIGINT)
FROM analytics_facts WHERE Gender IS NOT NULL GROUP BY Gender
UNION ALL
SELECT 'payment', CAST(row_number() OVER (ORDER BY sum(Revenue) DESC, PaymentMethod) AS INTEGER), PaymentMethod,
       CAST(sum(Revenue) AS DECIMAL(28,2)), CAST(sum(Profit) AS DECIMAL(28,2)), CAST(sum(Quantity) AS BIGINT),
       CAST(count(*) AS BIGINT)
FROM analytics_facts WHERE PaymentMethod IS NOT NULL GROUP BY PaymentMethod
UNION ALL
SELECT 'status', CAST(row_number() OVER (ORDER BY sum(Revenue) DESC, Status) AS INTEGER), Status,
       CAST(sum(Revenue) AS DECIMAL(28,2)), CAST(sum(Profit) AS DECIMAL(28,2)), CAST(sum(Quantity) AS BIGINT),
       CAST(count(*) AS BIGINT)
FROM analytics_facts WHERE Status IS NOT NULL GROUP BY Status
UNION ALL
SELECT * FROM (
  SELECT 'customer', CAST(row_number() OVER (ORDER BY sum(Revenue) DESC, CustomerKey) AS INTEGER) AS rank,
         coalesce(max(CustomerName), 'Customer ' || CAST(CustomerKey AS VARCHAR)),
         CAST(sum(Revenue) AS DECIMAL(28,2)), CAST(sum(Profit) AS DECIMAL(28,2)), CAST(sum(Quantity) AS BIGINT),
         CAST(count(*) AS BIGINT)
  FROM analytics_facts WHERE CustomerKey IS NOT NULL GROUP BY CustomerKey
) WHERE rank <= 10
UNION ALL
SELECT 'month', CAST(row_number() OVER (ORDER BY Year, Month) AS INTEGER),
       strftime(make_date(Year, Month, 1), '%B %Y'),
       CAST(sum(Revenue) AS DECIMAL(28,2)), CAST(sum(Profit) AS DECIMAL(28,2)), CAST(sum(Quantity) AS BIGINT),
       CAST(count(*) AS BIGINT)
FROM analytics_facts WHERE Year IS NOT NULL AND Month IS NOT NULL GROUP BY Year, Month
