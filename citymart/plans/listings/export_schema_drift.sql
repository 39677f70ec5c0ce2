SELECT field,
       field IN ('id', 'name', 'host_id', 'neighbourhood', 'room_type', 'minimum_nights', 'number_of_reviews',
                 'last_review', 'reviews_per_month', 'calculated_host_listings_count', 'availability_365',
                 'updated_date', 'city', 'column_19', 'coordinates', 'column_20') AS declared,
       count(*) AS n_lines, count(*) FILTER (kind = 'NULL') AS n_null,
       min(ds) AS first_ds, max(ds) AS last_ds, count(DISTINCT ds) AS n_days
FROM export_fields
WHERE field IS NOT NULL
GROUP BY field
