SELECT 'bronze_customers' AS "table", CustomerID AS key, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (CustomerID, FirstName, LastName, DOB, Gender, Phone, Email, Country, City,
                            Postcode, RegistrationDate)) AS BIGINT) AS versions
FROM bronze_customers WHERE CustomerID IS NOT NULL GROUP BY CustomerID HAVING count(*) > 1
UNION ALL
SELECT 'bronze_products', ProductID, CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT (ProductID, Category, Brand, CostPrice, SellingPrice, Weight, SupplierID)) AS BIGINT)
FROM bronze_products WHERE ProductID IS NOT NULL GROUP BY ProductID HAVING count(*) > 1
UNION ALL
SELECT 'bronze_orders', OrderID, CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT (OrderID, CustomerID, ProductID, Quantity, OrderDate, Status, PaymentMethod)) AS BIGINT)
FROM bronze_orders WHERE OrderID IS NOT NULL GROUP BY OrderID HAVING count(*) > 1
