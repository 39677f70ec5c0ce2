WITH days AS (
    SELECT ds FROM daily_run_status WHERE mart_written
), listed AS (
    SELECT ds, id, upper(replace(city, 'ß', 'SS')) AS city_key
    FROM typed_export_lines JOIN days USING (ds) WHERE country = 'France'
), served AS (
    SELECT ds, id, city_key
    FROM days
    JOIN (SELECT id, city_key, NULL AS sent_on FROM keyed_companies
          UNION ALL
          SELECT id, upper(replace(city, 'ß', 'SS')), created_at
          FROM company_staging_load) ON sent_on IS NULL OR sent_on <= ds
    QUALIFY row_number() OVER (PARTITION BY ds, id ORDER BY sent_on DESC NULLS LAST) = 1
)
SELECT coalesce(l.ds, c.ds) AS ds, coalesce(l.city_key, c.city_key) AS city, nb_listings, nb_customers
FROM (SELECT ds, city_key, count(DISTINCT id) AS nb_listings FROM listed GROUP BY ds, city_key) AS l
FULL JOIN (SELECT ds, city_key, count(DISTINCT id) AS nb_customers FROM served GROUP BY ds, city_key) AS c
    ON l.ds = c.ds AND l.city_key = c.city_key
