WITH cities AS (
    SELECT city, nb_listings, coalesce(nb_customers, 0) AS nb_customers,
           nb_listings / coalesce(nb_customers, 1) AS listings_per_customer
    FROM city_monitoring
    WHERE city IS NOT NULL AND nb_listings IS NOT NULL
)
SELECT (row_number() OVER (ORDER BY listings_per_customer DESC, nb_listings DESC, city))::INT AS rank, *
FROM cities
QUALIFY rank <= 100
