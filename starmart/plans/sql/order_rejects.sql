SELECT OrderID, CustomerID, ProductID, Quantity, OrderDate, Status, PaymentMethod, reason
FROM (
  SELECT *,
         CASE WHEN CustomerID IS NULL OR CustomerID = '' OR ProductID IS NULL OR ProductID = '' THEN 'missing_key'
              WHEN Quantity IS NULL OR Quantity <= 0 THEN 'bad_quantity' END AS first_reason,
         row_number() OVER (PARTITION BY OrderID, CustomerID, ProductID, Quantity, OrderDate, Status, PaymentMethod
                            ORDER BY OrderID) AS copy_no
  FROM (
    SELECT OrderID, CustomerID, ProductID,
           CASE WHEN regexp_full_match(trim(Quantity, ' '), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(Quantity, ' ') AS INTEGER) END AS Quantity,
           CASE WHEN regexp_full_match(OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(OrderDate, '%Y-%m-%d') AS DATE) END AS OrderDate,
           Status, PaymentMethod
    FROM bronze_orders
  ) parsed
) t
CROSS JOIN LATERAL (SELECT CASE WHEN first_reason IS NOT NULL THEN first_reason
                                WHEN copy_no > 1 THEN 'duplicate' END AS reason) r
WHERE reason IS NOT NULL
