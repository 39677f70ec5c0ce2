WITH marked AS (
    SELECT *,
           city_key IS NOT NULL AND count(DISTINCT side) OVER (PARTITION BY city_key) = 2 AS is_matched,
           count(DISTINCT [city_key]) OVER (PARTITION BY side, id) AS n_pairs
    FROM mart_members
)
SELECT side, count(id) AS n_rows, count(DISTINCT id) AS n_ids,
       count(DISTINCT (id, city_key)) FILTER (id IS NOT NULL) AS mart_total,
       count(DISTINCT id) FILTER (n_pairs > 1) AS n_multi_city_ids,
       count(DISTINCT id) FILTER (city_key IS NULL) AS n_null_city_ids,
       count(DISTINCT city_key) AS n_cities,
       count(DISTINCT city_key) FILTER (NOT is_matched) AS n_unmatched_cities,
       count(DISTINCT id) FILTER (is_matched) AS n_matched_ids
FROM (VALUES ('listings'), ('companies')) AS sides (side) LEFT JOIN marked USING (side)
GROUP BY side
