SELECT ProductID, Category, Brand, CostPrice, SellingPrice, Weight, SupplierID, _source_file, _ingested_at
FROM bronze_products
UNION ALL
SELECT product_id, category, brand_name, cost_price, sell_price, weight_kg, supplier_ref, _source_file, _ingested_at
FROM bronze_products_v2
