WITH flat_listings AS (
    SELECT * EXCLUDE (coordinates) REPLACE (reviews_per_month + 0.0 AS reviews_per_month),
           coordinates.lon + 0.0 AS "coordinates.lon", coordinates.lat + 0.0 AS "coordinates.lat"
    FROM listings
), cells AS (
    SELECT 'listings' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM flat_listings) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'companies', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM companies) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), names AS (
    SELECT 'listings' AS table_name,
           unnest(['id', 'name', 'host_id', 'neighbourhood', 'room_type', 'minimum_nights', 'number_of_reviews',
                   'last_review', 'reviews_per_month', 'calculated_host_listings_count', 'availability_365',
                   'updated_date', 'city', 'column_19', 'coordinates.lon', 'coordinates.lat',
                   'column_20']) AS column_name
    UNION ALL
    SELECT 'companies', unnest(['id', 'address', 'city', 'zip', 'created_at', 'updated_at'])
)
SELECT table_name, column_name, count(copies) AS n_rows, count(copies) - count(value) AS n_null,
       count(*) FILTER (trim(value, ' ') = '') AS n_blank, count(DISTINCT value) AS n_distinct,
       coalesce(max(copies), 0) AS top_count
FROM names
LEFT JOIN (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS copies FROM cells)
    USING (table_name, column_name)
GROUP BY table_name, column_name
