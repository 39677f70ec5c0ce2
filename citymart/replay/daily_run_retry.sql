WITH days AS (
    SELECT ds, day(ds) % 2 = 0 AS export_is_down, day(ds) % 3 = 0 AS inbox_is_down,
           replace(replace(listings_status, 'missing', 'failed'), 'rejected', 'failed') AS listed,
           replace(companies_status, 'rejected', 'failed') AS filed
    FROM daily_run_status
), attempts AS (
    SELECT ds, attempt,
           CASE WHEN attempt = 1 AND export_is_down THEN 'unreachable'
                WHEN attempt = 2 AND NOT export_is_down AND listed = 'loaded' THEN 'skipped'
                ELSE listed END AS listings_status,
           CASE WHEN attempt = 1 AND inbox_is_down THEN 'unreachable'
                WHEN attempt = 2 AND NOT inbox_is_down AND filed <> 'failed' THEN 'skipped'
                ELSE filed END AS companies_status,
           ds - (attempt = 1 AND inbox_is_down)::INT AS merged_until
    FROM days JOIN (VALUES (1), (2)) AS tries(attempt) ON true
), sizes AS (
    SELECT merged_until, count(id) AS company_rows, count(*) FILTER (n_rows > 1 OR was_updated) AS updated_rows
    FROM (SELECT merged_until, id, count(id) AS n_rows, bool_or(was_updated) AS was_updated
          FROM (SELECT DISTINCT merged_until FROM attempts)
          LEFT JOIN (SELECT id, DATE '0001-01-01' AS sent_on, updated_at IS NOT NULL AS was_updated FROM companies
                     UNION ALL
                     SELECT id, created_at, false FROM company_staging_load) ON sent_on <= merged_until
          GROUP BY ALL)
    GROUP BY ALL
)
SELECT ds, attempt, listings_status, companies_status,
       listings_status IN ('loaded', 'skipped') AND companies_status IN ('merged', 'no_file', 'skipped') AS complete,
       company_rows, updated_rows, CASE WHEN complete THEN company_rows ELSE 0 END AS mart_customers
FROM attempts JOIN sizes USING (merged_until)
