WITH sightings AS (
    SELECT id, sent_on, city_key, lag(city_key) OVER (PARTITION BY id ORDER BY sent_on NULLS FIRST) AS last_city
    FROM (SELECT id, NULL AS sent_on, city_key FROM keyed_companies
          UNION ALL
          SELECT id, created_at, city_key FROM keyed_batches)
    WHERE city_key IS NOT NULL
)
SELECT id, sent_on AS moved_on, last_city AS from_city, city_key AS to_city,
       row_number() OVER (PARTITION BY id ORDER BY sent_on)::INT AS move_no
FROM sightings
WHERE last_city <> city_key
