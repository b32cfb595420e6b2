, feed AS (
  SELECT ProductID, _ingested_at AS t, 1 AS feed, Category, Brand, CostPrice, SellingPrice, Weight, SupplierID
  FROM bronze_products
  UNION ALL
  SELECT product_id, _ingested_at, 2, category, brand_name, cost_price, sell_price, weight_kg, supplier_ref
  FROM bronze_products_v2
),
records AS (
  SELECT ProductID, t, Category,
         CASE WHEN Brand IS NULL OR Brand = '' OR Brand = 'NULL' THEN 'Unknown' ELSE trim(Brand, ' ') END AS Brand,
         TRY_CAST(regexp_replace(CostPrice, '[^0-9.]', '', 'g') AS DECIMAL(18,2)) AS CostPrice,
         TRY_CAST(regexp_replace(SellingPrice, '[^0-9.]', '', 'g') AS DECIMAL(18,2)) AS SellingPrice,
         Weight, SupplierID
  FROM feed WHERE ProductID <> ''
  QUALIFY row_number() OVER (PARTITION BY ProductID, t ORDER BY feed DESC) = 1
),
marked AS (
  SELECT *, row(Category, Brand, CostPrice, SellingPrice, Weight, SupplierID)::VARCHAR
            IS DISTINCT FROM lag(row(Category, Brand, CostPrice, SellingPrice, Weight, SupplierID)::VARCHAR)
                             OVER (PARTITION BY ProductID ORDER BY t) AS changed
  FROM records
)
SELECT ProductID, CAST(row_number() OVER w AS INTEGER) AS version, t AS valid_from, lead(t) OVER w AS valid_to,
       Category, Brand, CostPrice, SellingPrice, Weight, SupplierID
FROM marked WHERE changed WINDOW w AS (PARTITION BY ProductID ORDER BY t)
