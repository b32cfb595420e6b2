-- Bronze to analytics as DuckDB common table expressions, one per layer.
-- The raw tables are views named bronze_customers, bronze_products, bronze_orders.
silver_customers AS (
  SELECT CustomerID, FirstName, LastName,
         CASE WHEN regexp_full_match(DOB, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(DOB, '%Y-%m-%d') AS DATE) END AS DOB,
         Gender, Phone,
         lower(trim(Email, ' ')) AS Email,
         CASE WHEN trim(Country, ' ') IN ('UK', 'U.K.', 'GB', 'Great Britain', 'England')
              THEN 'United Kingdom' ELSE trim(Country, ' ') END AS Country,
         City, Postcode,
         CASE WHEN regexp_full_match(RegistrationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(RegistrationDate, '%Y-%m-%d') AS DATE) END AS RegistrationDate
  FROM bronze_customers
  WHERE CustomerID IS NOT NULL AND CustomerID <> ''
  QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY _ingested_at DESC) = 1
),
silver_products AS (
  SELECT ProductID, Category,
         CASE WHEN Brand IS NULL OR Brand = '' OR Brand = 'NULL' THEN 'Unknown' ELSE trim(Brand, ' ') END AS Brand,
         TRY_CAST(regexp_replace(CostPrice, '[^0-9.]', '', 'g') AS DECIMAL(18,2)) AS CostPrice,
         TRY_CAST(regexp_replace(SellingPrice, '[^0-9.]', '', 'g') AS DECIMAL(18,2)) AS SellingPrice,
         Weight, SupplierID
  FROM bronze_products
  WHERE ProductID IS NOT NULL AND ProductID <> ''
  QUALIFY row_number() OVER (PARTITION BY ProductID ORDER BY _ingested_at DESC) = 1
),
silver_orders AS (
  SELECT DISTINCT OrderID, CustomerID, ProductID, q AS Quantity, d AS OrderDate, Status, PaymentMethod
  FROM (
    SELECT OrderID, CustomerID, ProductID, Status, PaymentMethod,
           CASE WHEN regexp_full_match(trim(Quantity, ' '), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(Quantity, ' ') AS INTEGER) END AS q,
           CASE WHEN regexp_full_match(OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(OrderDate, '%Y-%m-%d') AS DATE) END AS d
    FROM bronze_orders
    WHERE CustomerID IS NOT NULL AND CustomerID <> '' AND ProductID IS NOT NULL AND ProductID <> ''
  ) typed
  WHERE q > 0
),
dim_customer AS (
  SELECT CustomerID AS CustomerID_BK, FirstName, LastName, DOB, Gender, Phone, Email, Country, City,
         Postcode, RegistrationDate, CAST(row_number() OVER (ORDER BY CustomerID) AS BIGINT) AS CustomerKey
  FROM silver_customers
),
dim_product AS (
  SELECT ProductID AS ProductID_BK, Category, Brand, CostPrice, SellingPrice, Weight, SupplierID,
         CAST(row_number() OVER (ORDER BY ProductID) AS BIGINT) AS ProductKey
  FROM silver_products
),
order_days AS (
  SELECT CAST(unnest(generate_series(CAST(min(OrderDate) AS TIMESTAMP), CAST(max(OrderDate) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS d
  FROM silver_orders
),
dim_date AS (
  SELECT d AS Date,
         CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS DateKey,
         CAST(day(d) AS INTEGER) AS Day, CAST(month(d) AS INTEGER) AS Month,
         CAST(year(d) AS INTEGER) AS Year, CAST(weekofyear(d) AS INTEGER) AS WeekOfYear,
         CAST(dayofweek(d) + 1 AS INTEGER) AS DayOfWeek
  FROM order_days
  WHERE d IS NOT NULL
),
fact_sales AS (
  SELECT o.OrderID AS OrderID_BK, c.CustomerKey, p.ProductKey, dd.DateKey, o.Quantity,
         CAST(o.Quantity * p.SellingPrice AS DECIMAL(18,2)) AS Revenue,
         CAST(o.Quantity * p.CostPrice AS DECIMAL(18,2)) AS Cost,
         CAST(CAST(o.Quantity * p.SellingPrice AS DECIMAL(18,2)) - CAST(o.Quantity * p.CostPrice AS DECIMAL(18,2))
              AS DECIMAL(18,2)) AS Profit,
         o.Status, o.PaymentMethod
  FROM silver_orders o
  JOIN dim_product p ON o.ProductID = p.ProductID_BK
  JOIN dim_customer c ON o.CustomerID = c.CustomerID_BK
  LEFT JOIN dim_date dd ON o.OrderDate = dd.Date
  WHERE p.SellingPrice IS NOT NULL AND p.CostPrice IS NOT NULL
),
product_scrub AS (
  SELECT ProductKey,
         trim(regexp_replace(regexp_replace(Category, '<[^>]*>', '', 'g'), '[^ -~]', '', 'g'), ' ') AS cat,
         trim(regexp_replace(regexp_replace(Brand, '<[^>]*>', '', 'g'), '[^ -~]', '', 'g'), ' ') AS brand
  FROM dim_product
),
product_labels AS (
  SELECT ProductKey,
         CASE WHEN lower(cat) IN ('', '-', '--', 'n/a', 'na', 'null', 'none', 'nil', 'nan', 'unknown', '?')
              THEN NULL ELSE cat END AS Category,
         CASE WHEN lower(brand) IN ('', '-', '--', 'n/a', 'na', 'null', 'none', 'nil', 'nan', 'unknown', '?')
              THEN NULL ELSE brand END AS Brand
  FROM product_scrub
),
customer_scrub AS (
  SELECT CustomerKey,
         trim(regexp_replace(regexp_replace(Gender, '<[^>]*>', '', 'g'), '[^ -~]', '', 'g'), ' ') AS g,
         trim(regexp_replace(regexp_replace(City, '<[^>]*>', '', 'g'), '[^ -~]', '', 'g'), ' ') AS city,
         trim(regexp_replace(regexp_replace(FirstName, '<[^>]*>', '', 'g'), '[^ -~]', '', 'g'), ' ') AS fn,
         trim(regexp_replace(regexp_replace(LastName, '<[^>]*>', '', 'g'), '[^ -~]', '', 'g'), ' ') AS ln
  FROM dim_customer
),
customer_tidy AS (
  SELECT CustomerKey,
         CASE WHEN lower(g) IN ('', '-', '--', 'n/a', 'na', 'null', 'none', 'nil', 'nan', 'unknown', '?')
              THEN NULL ELSE g END AS g,
         CASE WHEN lower(city) IN ('', '-', '--', 'n/a', 'na', 'null', 'none', 'nil', 'nan', 'unknown', '?')
              THEN NULL ELSE city END AS City,
         CASE WHEN lower(fn) IN ('', '-', '--', 'n/a', 'na', 'null', 'none', 'nil', 'nan', 'unknown', '?')
              THEN NULL ELSE fn END AS fn,
         CASE WHEN lower(ln) IN ('', '-', '--', 'n/a', 'na', 'null', 'none', 'nil', 'nan', 'unknown', '?')
              THEN NULL ELSE ln END AS ln
  FROM customer_scrub
),
customer_labels AS (
  SELECT CustomerKey,
         CASE upper(g) WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male'
                       WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
                       WHEN 'OTHER' THEN 'Other' WHEN 'NON-BINARY' THEN 'Other'
                       WHEN 'NONBINARY' THEN 'Other' WHEN 'X' THEN 'Other' END AS Gender,
         City,
         CASE WHEN fn IS NULL AND ln IS NULL THEN NULL ELSE concat_ws(' ', fn, ln) END AS CustomerName
  FROM customer_tidy
),
fact_scrub AS (
  SELECT f.*,
         trim(regexp_replace(regexp_replace(f.PaymentMethod, '<[^>]*>', '', 'g'), '[^ -~]', '', 'g'), ' ') AS pay,
         trim(regexp_replace(regexp_replace(f.Status, '<[^>]*>', '', 'g'), '[^ -~]', '', 'g'), ' ') AS st
  FROM fact_sales f
),
fact_tidy AS (
  SELECT fact_scrub.*,
         CASE WHEN lower(pay) IN ('', '-', '--', 'n/a', 'na', 'null', 'none', 'nil', 'nan', 'unknown', '?')
              THEN NULL ELSE pay END AS pay_label,
         CASE WHEN lower(st) IN ('', '-', '--', 'n/a', 'na', 'null', 'none', 'nil', 'nan', 'unknown', '?')
              THEN NULL ELSE st END AS status_label
  FROM fact_scrub
),
analytics_facts AS (
  SELECT dd.Year, dd.Month, p.Category, p.Brand, f.pay_label AS PaymentMethod, c.Gender,
         CASE WHEN f.status_label IS NULL THEN NULL ELSE
           array_to_string(list_transform(string_split(f.status_label, ' '),
                                          lambda w: upper(w[1:1]) || lower(w[2:])), ' ') END AS Status,
         c.City, c.CustomerName, f.CustomerKey, f.ProductKey, f.Revenue, f.Profit, f.Quantity
  FROM fact_tidy f
  LEFT JOIN product_labels p ON f.ProductKey = p.ProductKey
  LEFT JOIN customer_labels c ON f.CustomerKey = c.CustomerKey
  LEFT JOIN dim_date dd ON f.DateKey = dd.DateKey
)
