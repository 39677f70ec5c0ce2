WITH marked AS (
    SELECT ds, is_bad,
           id_value IN (SELECT id FROM companies)
               OR ds > min(ds) FILTER (NOT is_bad) OVER (PARTITION BY id_value) AS is_known
    FROM judged_records
)
SELECT ds, count(*) AS n_records, count(*) FILTER (is_bad) AS n_quarantined,
       count(*) FILTER (NOT is_bad AND NOT is_known) AS n_inserted,
       count(*) FILTER (NOT is_bad AND is_known) AS n_updated
FROM marked
GROUP BY ds
