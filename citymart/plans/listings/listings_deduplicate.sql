SELECT id, host_id, city, updated_date, number_of_reviews,
       count(*) OVER (PARTITION BY id) AS n_rows, count(DISTINCT [city_key]) OVER (PARTITION BY id) AS n_cities
FROM keyed_listings
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_date DESC NULLS LAST, number_of_reviews DESC NULLS LAST, host_id, city NULLS LAST
) = 1
