SELECT OrderID, CustomerID, ProductID,
       CAST(trim(Quantity, ' ') AS INTEGER) AS Quantity,
       CASE WHEN regexp_full_match(OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(OrderDate, '%Y-%m-%d') AS DATE) END AS OrderDate,
       Status, PaymentMethod
FROM (
  SELECT * FROM bronze_orders
  QUALIFY row_number() OVER (PARTITION BY OrderID ORDER BY _ingested_at DESC) = 1
) cur
WHERE CustomerID IS NOT NULL AND CustomerID <> '' AND ProductID IS NOT NULL AND ProductID <> ''
  AND regexp_full_match(trim(Quantity, ' '), '[+-]?[0-9]+')
  AND TRY_CAST(trim(Quantity, ' ') AS INTEGER) > 0
