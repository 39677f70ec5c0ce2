WITH towns AS (
    SELECT trim(city_key, ' ') AS city, lon, lat
    FROM keyed_directory
    WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
), rows AS (
    SELECT DISTINCT id, nullif(trim(city_key, ' '), '') AS city, unnest(coordinates) FROM keyed_listings
), readings AS (
    SELECT *, 'ok' AS reading, lon AS x, lat AS y FROM rows
    UNION ALL
    SELECT *, 'swapped', lat, lon FROM rows
), near AS (
    SELECT id, city, readings.lon, readings.lat, min(reading) AS reading
    FROM readings JOIN towns USING (city)
    WHERE CASE WHEN isfinite(x + y) THEN
              2 * 6371 * asin(sqrt(least(1, abs(pow(sin(radians(towns.lat - y) / 2), 2)
                  + cos(radians(y)) * cos(radians(towns.lat)) * pow(sin(radians(towns.lon - x) / 2), 2))))) <= 25
          END
    GROUP BY ALL
)
SELECT id, city, lon, lat,
       CASE WHEN lon IS NULL OR lat IS NULL THEN 'missing'
            WHEN NOT (lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90) THEN 'out_of_range'
            WHEN lon = 0 AND lat = 0 THEN 'zero'
            WHEN city IS NULL OR city NOT IN (SELECT city FROM towns) THEN 'unchecked'
            ELSE coalesce(reading, 'elsewhere') END AS status
FROM rows LEFT JOIN near USING (id, city, lon, lat)
