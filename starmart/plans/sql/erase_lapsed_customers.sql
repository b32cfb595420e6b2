, seen AS (
  SELECT CustomerID, _ingested_at FROM bronze_customers UNION ALL SELECT CustomerID, _ingested_at FROM bronze_orders
),
lapsed AS (
  SELECT CustomerID FROM seen GROUP BY 1
  HAVING max(_ingested_at) < (SELECT max(_ingested_at) FROM bronze_orders) - INTERVAL 365 DAY
)
SELECT CustomerID, CASE WHEN NOT erased THEN FirstName END, CASE WHEN NOT erased THEN LastName END,
       CASE WHEN NOT erased THEN DOB END, Gender, CASE WHEN NOT erased THEN Phone END, CASE WHEN NOT erased THEN Email END,
       Country, City, CASE WHEN NOT erased THEN Postcode END, RegistrationDate, erased
FROM (SELECT *, CustomerID IN (SELECT CustomerID FROM lapsed WHERE CustomerID IS NOT NULL) AS erased FROM silver_customers)
