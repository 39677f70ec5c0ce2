SELECT ds,
       count(*) FILTER (is_new) AS n_inserted,
       count(*) FILTER (NOT is_new AND differs) AS n_changed,
       count(*) FILTER (NOT is_new AND NOT differs) AS n_unchanged,
       count(*) FILTER (city IS NULL AND old_city IS NOT NULL) AS n_city_cleared,
       (SELECT count(DISTINCT id)
        FROM company_steps AS seen
        WHERE seen.ds IS NULL OR seen.ds <= steps.ds) AS company_rows
FROM company_steps AS steps
WHERE ds IS NOT NULL
GROUP BY ds
