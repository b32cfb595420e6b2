SELECT ProductID, Category,
       CASE WHEN Brand IS NULL OR Brand = '' OR Brand = 'NULL' THEN 'Unknown' ELSE trim(Brand, ' ') END AS Brand,
       TRY_CAST(regexp_replace(CostPrice, '[^0-9.]', '', 'g') AS DECIMAL(18,2)) AS CostPrice,
       TRY_CAST(regexp_replace(SellingPrice, '[^0-9.]', '', 'g') AS DECIMAL(18,2)) AS SellingPrice,
       Weight, SupplierID
FROM (
  SELECT ProductID, Category, Brand, CostPrice, SellingPrice, Weight, SupplierID, _ingested_at FROM bronze_products
  UNION ALL
  SELECT product_id, category, brand_name, cost_price, sell_price, weight_kg, supplier_ref, _ingested_at
  FROM bronze_products_v2
) feed
WHERE ProductID IS NOT NULL AND ProductID <> ''
QUALIFY row_number() OVER (PARTITION BY ProductID ORDER BY _ingested_at DESC) = 1
