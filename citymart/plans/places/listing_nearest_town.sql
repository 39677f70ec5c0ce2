SELECT DISTINCT id, lon, lat, zip, town, distance_km
FROM located_listings
LEFT JOIN (SELECT id, lon, lat, zip, town, distance_km FROM directory_distances WHERE distance_km <= 25
           QUALIFY row_number() OVER (PARTITION BY id, lon, lat ORDER BY distance_km, zip, town) = 1)
               USING (id, lon, lat)
