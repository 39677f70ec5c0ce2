WITH states AS (
    SELECT id, address, city, zip, created_at, updated_at, NULL AS arrived_at FROM companies
    UNION ALL
    SELECT id, address, city, zip, created_at, created_at, arrived_at
    FROM company_batches JOIN company_files ON file_name = strftime(created_at, '%Y-%m-%d.csv')
)
SELECT id, address, city, zip,
       first_value(created_at) OVER in_order AS created_at,
       CASE WHEN arrived_at IS NULL OR row_number() OVER in_order > 1 THEN updated_at END AS updated_at,
       coalesce(states.created_at < max(states.created_at) FILTER (arrived_at IS NOT NULL)
           OVER in_order, false) AS outdated
FROM states
WINDOW in_order AS (PARTITION BY id ORDER BY arrived_at NULLS FIRST, states.created_at)
QUALIFY lead(id) OVER in_order IS NULL
