WITH days AS (
    SELECT ds, ds = max(ds) OVER () AS is_last FROM listing_snapshots GROUP BY ds QUALIFY ds > min(ds) OVER ()
), listed AS (
    SELECT ds, id, city_key FROM keyed_snapshots JOIN days USING (ds) WHERE NOT is_last
    UNION ALL
    SELECT ds, id, city_key FROM keyed_listings JOIN days ON is_last
), served AS (
    SELECT ds, id, city_key FROM days JOIN keyed_companies ON true
)
SELECT coalesce(l.ds, c.ds) AS ds, coalesce(l.city_key, c.city_key) AS city, nb_listings, nb_customers
FROM (SELECT ds, city_key, count(DISTINCT id) AS nb_listings FROM listed GROUP BY ds, city_key) AS l
FULL JOIN (SELECT ds, city_key, count(DISTINCT id) AS nb_customers FROM served GROUP BY ds, city_key) AS c
    ON l.ds = c.ds AND l.city_key = c.city_key
