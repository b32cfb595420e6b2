, parsed AS (
  SELECT _source_file, _ingested_at, OrderID, CustomerID, ProductID, Status, PaymentMethod,
         CASE WHEN regexp_full_match(trim(Quantity, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(Quantity, ' ') AS INTEGER) END AS q,
         CASE WHEN regexp_full_match(OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(OrderDate, '%Y-%m-%d') AS DATE) END AS d
  FROM bronze_orders
),
judged AS (
  SELECT *, CASE WHEN coalesce(CustomerID, '') = '' OR coalesce(ProductID, '') = '' THEN 'missing_key'
                 WHEN q IS NULL OR q <= 0 THEN 'bad_quantity' END AS reject
  FROM parsed
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY reject, OrderID, CustomerID, ProductID, q, d, Status, PaymentMethod
                               ORDER BY _ingested_at, _source_file) AS copy
  FROM judged
),
fates AS (
  SELECT _source_file, CASE WHEN reject IS NOT NULL THEN reject WHEN copy > 1 THEN 'duplicate'
                            WHEN p.ProductID_BK IS NULL THEN 'unknown_product'
                            WHEN c.CustomerID_BK IS NULL THEN 'unknown_customer'
                            WHEN p.SellingPrice IS NULL OR p.CostPrice IS NULL THEN 'unpriced' ELSE 'in_fact' END AS fate
  FROM placed LEFT JOIN dim_product p ON ProductID = ProductID_BK LEFT JOIN dim_customer c ON CustomerID = CustomerID_BK
)
SELECT _source_file AS source_file, count(*) AS landed, count(*) FILTER (fate = 'missing_key') AS missing_key,
       count(*) FILTER (fate = 'bad_quantity') AS bad_quantity, count(*) FILTER (fate = 'duplicate') AS duplicates,
       count(*) FILTER (fate = 'unknown_product') AS unknown_product,
       count(*) FILTER (fate = 'unknown_customer') AS unknown_customer, count(*) FILTER (fate = 'unpriced') AS unpriced,
       count(*) FILTER (fate = 'in_fact') AS in_fact
FROM fates GROUP BY 1
