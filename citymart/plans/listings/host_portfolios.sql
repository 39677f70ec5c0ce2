SELECT host_id, count(DISTINCT id) AS nb_listings, count(DISTINCT city_key) AS n_cities,
       first(city_key ORDER BY in_city DESC, city_key) FILTER (city_key IS NOT NULL) AS main_city,
       max(calculated_host_listings_count) AS declared_count, declared_count = nb_listings AS count_agrees
FROM (SELECT *, count(DISTINCT id) OVER (PARTITION BY host_id, city_key) AS in_city FROM keyed_listings)
GROUP BY host_id
