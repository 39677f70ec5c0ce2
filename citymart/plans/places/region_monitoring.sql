WITH areas AS (
    SELECT zip, city_key, [region, department] AS area
    FROM keyed_directory WHERE region IS NOT NULL AND department IS NOT NULL
), placed AS (
    SELECT id AS listing, NULL AS company, (SELECT min(area) FROM areas WHERE areas.city_key = l.city_key) AS area
    FROM keyed_listings AS l
    UNION ALL
    SELECT NULL, id, (SELECT min(area) FROM areas WHERE areas.zip = zip_clean) FROM keyed_companies
)
SELECT CASE grouping(region, department) WHEN 0 THEN 'department' WHEN 1 THEN 'region' ELSE 'total' END AS level,
       region, department, count(DISTINCT listing) AS nb_listings, count(DISTINCT company) AS nb_customers
FROM (SELECT *, coalesce(area[1], 'unknown') AS region, coalesce(area[2], 'unknown') AS department FROM placed)
GROUP BY ROLLUP (region, department)
