SELECT * FROM fact_sales
