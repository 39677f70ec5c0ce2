SELECT ds, country, country IS NOT DISTINCT FROM 'France' AS kept, count(*) AS n_lines,
       count(*) FILTER (reason IS NULL) AS n_usable, count(DISTINCT id) FILTER (reason IS NULL) AS n_listings
FROM typed_export_lines
GROUP BY ds, country
