WITH spellings AS (
    SELECT city_key AS spelling, folded,
           count(DISTINCT id) FILTER (side = 'listings') AS nb_listings,
           count(DISTINCT id) FILTER (side = 'companies') AS nb_customers
    FROM folded_members
    WHERE folded IS NOT NULL
    GROUP BY city_key, folded
)
SELECT spelling, folded,
       first_value(spelling) OVER (PARTITION BY folded ORDER BY nb_listings + nb_customers DESC, spelling) AS preferred,
       nb_listings, nb_customers
FROM spellings
QUALIFY count(*) OVER (PARTITION BY folded) > 1
