SELECT DATE '2024-01-01' AS ds, coalesce(l.city_key, c.city_key) AS city, nb_listings, nb_customers
FROM (SELECT city_key, count(DISTINCT id) AS nb_listings FROM keyed_listings GROUP BY city_key) AS l
FULL JOIN (SELECT city_key, count(DISTINCT id) AS nb_customers FROM keyed_companies GROUP BY city_key) AS c
    ON l.city_key = c.city_key
