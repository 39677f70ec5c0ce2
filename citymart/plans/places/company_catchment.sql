SELECT zip, nb_customers, count(DISTINCT id) AS nb_listings, count(DISTINCT host_id) AS nb_hosts
FROM (SELECT zip_clean AS zip, count(*) AS nb_customers FROM keyed_companies GROUP BY 1)
LEFT JOIN (SELECT * FROM directory_distances WHERE distance_km <= 10) USING (zip)
WHERE zip IN (SELECT zip FROM postal_codes WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90)
GROUP BY zip, nb_customers
