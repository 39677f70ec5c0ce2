-- Each distinct listing position with every directory entry up to 25 km away, and some beyond.
SELECT p.*, d.zip, d.city AS town,
       2 * 6371 * asin(sqrt(least(1, pow(sin(radians(d.lat - p.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - p.lon) / 2), 2)))) AS distance_km
FROM (SELECT DISTINCT id, host_id, lon, lat FROM located_listings) AS p
JOIN postal_codes AS d ON d.lat BETWEEN p.lat - 0.23 AND p.lat + 0.23
WHERE d.lon BETWEEN -180 AND 180 AND d.lat BETWEEN -90 AND 90
