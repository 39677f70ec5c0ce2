WITH days AS (
    SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds
    FROM (SELECT ds FROM listing_exports UNION ALL SELECT ds FROM company_records)
), extracts AS (
    SELECT ds, count(*) AS n, count(reason) = 0 AS is_good FROM typed_export_lines WHERE country = 'France' GROUP BY ds
), files AS (
    SELECT ds, NOT bool_or(is_bad) AS is_good FROM judged_records GROUP BY ds
)
SELECT days.ds,
       CASE extracts.is_good WHEN true THEN 'loaded' WHEN false THEN 'rejected' ELSE 'missing' END AS listings_status,
       CASE files.is_good WHEN true THEN 'merged' WHEN false THEN 'rejected' ELSE 'no_file' END AS companies_status,
       listings_status = 'loaded' AND companies_status <> 'rejected' AS mart_written,
       coalesce((SELECT arg_max(n, e.ds) FROM extracts AS e WHERE e.is_good AND e.ds <= days.ds), 0) AS listing_rows,
       (SELECT count(*)
        FROM (SELECT id
              FROM companies UNION SELECT id FROM company_staging_load WHERE created_at <= days.ds)) AS company_rows
FROM days LEFT JOIN extracts USING (ds) LEFT JOIN files USING (ds)
