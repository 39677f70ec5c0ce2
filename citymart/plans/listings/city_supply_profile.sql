SELECT city_key AS city, room_type, count(DISTINCT id) AS nb_listings, count(DISTINCT host_id) AS nb_hosts,
       count(DISTINCT id) FILTER (last_review >= DATE '2023-01-01') AS nb_active,
       median(minimum_nights::DOUBLE) AS median_nights,
       avg(availability_365) FILTER (availability_365 BETWEEN 0 AND 365) AS mean_availability
FROM keyed_listings
GROUP BY city_key, room_type
