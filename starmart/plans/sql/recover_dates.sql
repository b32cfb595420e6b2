SELECT OrderID, _ingested_at, OrderDate AS OrderDate_raw,
       CASE
         WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_strptime(t, '%Y-%m-%d')) BETWEEN 1900 AND 2099
           THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND year(try_strptime(t, '%d/%m/%Y')) BETWEEN 1900 AND 2099
           THEN CAST(try_strptime(t, '%d/%m/%Y') AS DATE)
         WHEN regexp_full_match(t, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND year(try_strptime(t, '%m-%d-%Y')) BETWEEN 1900 AND 2099
           THEN CAST(try_strptime(t, '%m-%d-%Y') AS DATE)
         WHEN regexp_full_match(t, '[0-9]{8}') AND year(try_strptime(t, '%Y%m%d')) BETWEEN 1900 AND 2099
           THEN CAST(try_strptime(t, '%Y%m%d') AS DATE)
       END AS OrderDate
FROM (SELECT *, trim(OrderDate, ' ') AS t FROM bronze_orders) o
