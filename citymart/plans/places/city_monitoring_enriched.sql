SELECT coalesce(l.city, c.city) AS city, nb_listings, nb_customers, nb_filled
FROM (SELECT city_key AS city, count(DISTINCT id) AS nb_listings FROM keyed_listings GROUP BY 1) AS l
FULL JOIN (SELECT city, count(DISTINCT id) AS nb_customers, count(*) FILTER (source = 'zip') AS nb_filled
           FROM company_city_from_zip GROUP BY city) AS c
    ON l.city = c.city
