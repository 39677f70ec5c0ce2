SELECT city, (row_number() OVER (PARTITION BY city ORDER BY n DESC, host_id))::INT AS rank, host_id,
       n AS nb_listings, n / mart.nb_listings AS share, coalesce(nb_customers, 0) AS nb_customers
FROM (SELECT city_key AS city, host_id, count(DISTINCT id) AS n FROM keyed_listings GROUP BY 1, 2)
JOIN city_monitoring AS mart USING (city)
QUALIFY rank <= 3
