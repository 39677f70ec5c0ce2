WITH events AS (
    SELECT ds, city_key, is_new::INT AS new, (NOT is_new)::INT AS moved_in, 0 AS moved_out
    FROM company_steps WHERE is_new OR city_key IS DISTINCT FROM old_city_key
    UNION ALL
    SELECT ds, old_city_key, 0, 0, 1 FROM company_steps WHERE NOT is_new AND city_key IS DISTINCT FROM old_city_key
), stays AS (
    SELECT city_key, ds AS arrived, lead(ds) OVER (PARTITION BY id ORDER BY ds NULLS FIRST) AS replaced
    FROM company_steps
)
SELECT ds, city_key AS city,
       sum(new)::BIGINT AS n_new, sum(moved_in)::BIGINT AS n_moved_in, sum(moved_out)::BIGINT AS n_moved_out,
       (SELECT count(*) FROM stays
        WHERE stays.city_key IS NOT DISTINCT FROM events.city_key
          AND (arrived IS NULL OR arrived <= ds) AND (replaced IS NULL OR replaced > ds)) AS nb_customers
FROM events
WHERE ds IS NOT NULL
GROUP BY ds, city_key
