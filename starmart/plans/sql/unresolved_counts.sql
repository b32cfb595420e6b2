SELECT CAST(count(*) FILTER (WHERE Brand IS NULL) AS BIGINT) AS no_brand,
       CAST(count(*) FILTER (WHERE PaymentMethod IS NULL) AS BIGINT) AS no_payment,
       CAST(count(*) FILTER (WHERE Gender IS NULL) AS BIGINT) AS no_gender,
       CAST(count(*) FILTER (WHERE Year IS NULL) AS BIGINT) AS no_date
FROM analytics_facts
