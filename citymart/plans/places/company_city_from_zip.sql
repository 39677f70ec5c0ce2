WITH matched AS (
    SELECT id, any_value(c.city_key) AS given, min(d.city_key) AS town, count(DISTINCT d.city_key) AS n_candidates,
           CASE WHEN trim(given, ' ') <> '' THEN 'given'
                WHEN n_candidates = 1 THEN 'zip'
                WHEN n_candidates > 1 THEN 'ambiguous'
                ELSE 'none' END AS source
    FROM keyed_companies AS c LEFT JOIN keyed_directory AS d ON d.zip = zip_clean
    GROUP BY id
)
SELECT id, CASE source WHEN 'given' THEN given WHEN 'zip' THEN town END AS city, source, n_candidates FROM matched
