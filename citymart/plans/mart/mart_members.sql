-- Both tables as one.
SELECT 'listings' AS side, id, city_key FROM keyed_listings
UNION ALL
SELECT 'companies', id, city_key FROM keyed_companies
