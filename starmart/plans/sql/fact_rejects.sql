SELECT o.OrderID, o.CustomerID, o.ProductID, o.Quantity, o.OrderDate, o.Status, o.PaymentMethod,
       CASE WHEN p.ProductID_BK IS NULL THEN 'unknown_product'
            WHEN c.CustomerID_BK IS NULL THEN 'unknown_customer'
            WHEN p.SellingPrice IS NULL OR p.CostPrice IS NULL THEN 'unpriced' END AS reason
FROM silver_orders o
LEFT JOIN dim_product p ON o.ProductID = p.ProductID_BK
LEFT JOIN dim_customer c ON o.CustomerID = c.CustomerID_BK
WHERE p.ProductID_BK IS NULL OR c.CustomerID_BK IS NULL OR p.SellingPrice IS NULL OR p.CostPrice IS NULL
