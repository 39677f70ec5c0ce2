WITH days AS (
    SELECT unnest(generate_series(min(created_at), max(created_at), INTERVAL 1 DAY))::DATE AS ds FROM company_batches
), sent AS (
    SELECT id, city_key, NULL AS sent_on, true AS in_time FROM keyed_companies
    UNION ALL
    SELECT id, city_key, created_at, coalesce(arrived_at <= created_at + INTERVAL 36 HOUR, false)
    FROM keyed_batches LEFT JOIN company_files ON file_name = strftime(created_at, '%Y-%m-%d') || '.csv'
), placed AS (
    SELECT ds, city_key, is_restated
    FROM days
    JOIN (VALUES (false), (true)) AS marts(is_restated) ON true
    JOIN sent ON (sent_on IS NULL OR sent_on <= ds) AND (in_time OR is_restated)
    QUALIFY row_number() OVER (PARTITION BY ds, is_restated, id ORDER BY sent_on DESC NULLS LAST) = 1
)
SELECT ds, city_key AS city, coalesce(any_value(n_listed), 0) AS nb_listings,
       count(*) FILTER (NOT is_restated) AS nb_published, count(*) FILTER (is_restated) AS nb_restated
FROM placed
LEFT JOIN (SELECT city_key, count(DISTINCT id) AS n_listed FROM keyed_listings GROUP BY city_key) USING (city_key)
GROUP BY ds, city_key
HAVING nb_published <> nb_restated
