SELECT coalesce(l.city, c.city) AS city, nb_listings, nb_customers
FROM (SELECT city_key AS city, count(DISTINCT id) AS nb_listings FROM keyed_listings GROUP BY 1) AS l
FULL JOIN (SELECT upper(replace(city, 'ß', 'SS')) AS city, count(*) AS nb_customers
           FROM company_batch_merge GROUP BY 1) AS c
    ON l.city = c.city
