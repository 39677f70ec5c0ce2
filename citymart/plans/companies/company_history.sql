SELECT id, (row_number() OVER in_order)::INT AS version, address, city, zip,
       since AS valid_from, lead(since) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM company_steps
WHERE is_new OR differs
WINDOW in_order AS (PARTITION BY id ORDER BY ds NULLS FIRST)
