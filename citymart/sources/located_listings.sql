-- The listings with valid coordinates.
SELECT id, host_id, name, coordinates.lon AS lon, coordinates.lat AS lat
FROM listings
WHERE coordinates.lon BETWEEN -180 AND 180 AND coordinates.lat BETWEEN -90 AND 90
