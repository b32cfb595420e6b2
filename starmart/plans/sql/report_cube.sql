SELECT CASE WHEN GROUPING(brand) = 0 THEN 'brand' WHEN GROUPING(category) = 0 THEN 'category'
            WHEN GROUPING(city) = 0 THEN 'city' WHEN GROUPING(gender) = 0 THEN 'gender'
            WHEN GROUPING(payment) = 0 THEN 'payment' WHEN GROUPING(status) = 0 THEN 'status'
            WHEN GROUPING(customer) = 0 THEN 'customer' WHEN GROUPING(month) = 0 THEN 'month'
            ELSE 'total' END AS grouping,
       coalesce(brand, category, city, gender, payment, status, customer, month) AS label,
       CAST(sum(Revenue) AS DECIMAL(28,2)) AS revenue, CAST(sum(Profit) AS DECIMAL(28,2)) AS profit,
       CAST(sum(Quantity) AS BIGINT) AS quantity, CAST(count(*) AS BIGINT) AS orders
FROM (
  SELECT Brand AS brand, Category AS category, City AS city, Gender AS gender, PaymentMethod AS payment,
         Status AS status, CAST(CustomerKey AS VARCHAR) AS customer,
         CASE WHEN Year IS NOT NULL AND Month IS NOT NULL
              THEN lpad(CAST(Year AS VARCHAR), 4, '0') || '-' || lpad(CAST(Month AS VARCHAR), 2, '0') END AS month,
         Revenue, Profit, Quantity
  FROM analytics_facts
) l
GROUP BY GROUPING SETS ((), (brand), (category), (city), (gender), (payment), (status), (customer), (month))
