WITH days AS (
    SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM company_records
), served AS (
    SELECT ds, id, city_key, updated_at IS NOT NULL OR count(*) OVER (PARTITION BY ds, id) > 1 AS is_updated
    FROM days
    JOIN (SELECT id, city_key, updated_at, NULL AS sent_on FROM keyed_companies
          UNION ALL
          SELECT id, upper(replace(city, 'ß', 'SS')), NULL, created_at
          FROM company_staging_load) ON sent_on IS NULL OR sent_on <= ds
    QUALIFY row_number() OVER (PARTITION BY ds, id ORDER BY sent_on DESC NULLS LAST) = 1
)
SELECT ds,
       (SELECT count(*) FROM served WHERE served.ds = days.ds) AS company_rows,
       (SELECT count(*) FROM served WHERE served.ds = days.ds AND is_updated) AS updated_rows,
       CASE WHEN ds IN (SELECT ds FROM judged_records WHERE is_bad) THEN 0
            ELSE (SELECT count(*)
                  FROM (SELECT city_key, CASE WHEN city_key IS NULL THEN 'listings' END FROM keyed_listings
                        UNION
                        SELECT city_key, CASE WHEN city_key IS NULL THEN 'companies' END
                        FROM served WHERE served.ds = days.ds))
       END AS mart_rows
FROM days
