SELECT date_trunc('week', created_at)::DATE AS week_start, city_key AS city,
       count(*) AS n_records, count(DISTINCT id) AS n_companies, count(*) - count(zip) AS n_no_zip
FROM keyed_batches
GROUP BY 1, 2
