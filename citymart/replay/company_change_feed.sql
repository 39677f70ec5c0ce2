WITH sent AS (
    SELECT NULL AS ds, id, address, city, zip, created_at AS dated, updated_at AS last_updated FROM companies
    UNION ALL
    SELECT created_at, id, address, city, zip, created_at, NULL FROM company_batches
), states AS (
    SELECT ds, id, address, city, zip, first_value(dated) OVER in_order AS created_at,
           CASE WHEN row_number() OVER in_order = 1 THEN last_updated ELSE ds END AS updated_at
    FROM sent WINDOW in_order AS (PARTITION BY id ORDER BY ds NULLS FIRST)
)
SELECT ds, id, CASE WHEN row_number() OVER by_day = 1 THEN 'insert' ELSE 'update' END AS action,
       lag(address) OVER by_day AS old_address, lag(city) OVER by_day AS old_city, lag(zip) OVER by_day AS old_zip,
       lag(updated_at) OVER by_day AS old_updated_at, address, city, zip, created_at, updated_at
FROM states WINDOW by_day AS (PARTITION BY id ORDER BY ds NULLS FIRST)
QUALIFY ds IS NOT NULL
