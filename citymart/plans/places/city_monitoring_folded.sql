SELECT folded AS city,
       nullif(count(DISTINCT id) FILTER (side = 'listings'), 0) AS nb_listings,
       nullif(count(DISTINCT id) FILTER (side = 'companies'), 0) AS nb_customers,
       count(DISTINCT city_key) AS n_spellings
FROM folded_members
GROUP BY folded
