SELECT ds, city, nb_listings, NULL AS nb_customers FROM city_monitoring WHERE nb_listings IS NOT NULL
UNION ALL
SELECT ds + 1, city, nb_listings, nb_customers FROM city_monitoring
