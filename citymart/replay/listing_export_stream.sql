SELECT ds, upper(replace(city, 'ß', 'SS')) AS city, count(DISTINCT id) AS nb_listings, count(*) AS n_lines
FROM typed_export_lines
WHERE country = 'France' AND reason IS NULL
GROUP BY 1, 2
