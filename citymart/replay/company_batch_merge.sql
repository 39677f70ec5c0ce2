WITH states AS (
    SELECT id, address, city, zip, created_at, updated_at, 0 AS step FROM companies
    UNION ALL
    SELECT id, address, city, zip, created_at, created_at, 1 FROM company_batches
)
SELECT id, address, city, zip,
       first_value(created_at) OVER in_order AS created_at,
       CASE WHEN step = 0 OR row_number() OVER in_order > 1 THEN updated_at END AS updated_at
FROM states
WINDOW in_order AS (PARTITION BY id ORDER BY step, states.created_at)
QUALIFY lead(id) OVER in_order IS NULL
