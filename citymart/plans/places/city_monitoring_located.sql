WITH listed AS (
    SELECT id, upper(replace(town, 'ß', 'SS')) AS city FROM listing_nearest_town
    UNION ALL
    SELECT id, NULL
    FROM listings
    WHERE (coordinates.lon BETWEEN -180 AND 180 AND coordinates.lat BETWEEN -90 AND 90) IS NOT TRUE
), served AS (
    SELECT id, CASE WHEN count(DISTINCT d.city_key) = 1 THEN min(d.city_key) END AS city
    FROM keyed_companies LEFT JOIN keyed_directory AS d ON d.zip = zip_clean
    GROUP BY id
)
SELECT coalesce(l.city, c.city) AS city, nb_listings, nb_customers
FROM (SELECT city, count(DISTINCT id) AS nb_listings FROM listed GROUP BY city) AS l
FULL JOIN (SELECT city, count(*) AS nb_customers FROM served GROUP BY city) AS c ON l.city = c.city
