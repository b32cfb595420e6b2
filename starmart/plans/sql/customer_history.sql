, records AS (
  SELECT DISTINCT CustomerID, _ingested_at AS t, FirstName, LastName,
         CASE WHEN regexp_full_match(DOB, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(DOB, '%Y-%m-%d') AS DATE) END AS DOB,
         Gender, Phone, lower(trim(Email, ' ')) AS Email,
         CASE WHEN trim(Country, ' ') IN ('UK', 'U.K.', 'GB', 'Great Britain', 'England')
              THEN 'United Kingdom' ELSE trim(Country, ' ') END AS Country,
         City, Postcode,
         CASE WHEN regexp_full_match(RegistrationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(RegistrationDate, '%Y-%m-%d') AS DATE) END AS RegistrationDate
  FROM bronze_customers WHERE CustomerID <> ''
),
marked AS (
  SELECT *, row(FirstName, LastName, DOB, Gender, Phone, Email, Country, City, Postcode, RegistrationDate)::VARCHAR
            IS DISTINCT FROM lag(row(FirstName, LastName, DOB, Gender, Phone, Email, Country, City, Postcode,
                                     RegistrationDate)::VARCHAR) OVER (PARTITION BY CustomerID ORDER BY t) AS changed
  FROM records
)
SELECT CustomerID, CAST(row_number() OVER w AS INTEGER) AS version, t AS valid_from, lead(t) OVER w AS valid_to,
       FirstName, LastName, DOB, Gender, Phone, Email, Country, City, Postcode, RegistrationDate
FROM marked WHERE changed WINDOW w AS (PARTITION BY CustomerID ORDER BY t)
