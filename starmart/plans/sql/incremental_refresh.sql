SELECT o.OrderID, o.CustomerID, o.ProductID, o.Quantity, o.OrderDate, o.Status, o.PaymentMethod,
       CAST(o.Quantity * p.SellingPrice AS DECIMAL(18,2)) AS Revenue,
       CAST(o.Quantity * p.CostPrice AS DECIMAL(18,2)) AS Cost,
       CAST(o.Quantity * (p.SellingPrice - p.CostPrice) AS DECIMAL(18,2)) AS Profit
FROM silver_orders o JOIN silver_products p USING (ProductID) JOIN silver_customers c USING (CustomerID)
WHERE p.SellingPrice IS NOT NULL AND p.CostPrice IS NOT NULL
