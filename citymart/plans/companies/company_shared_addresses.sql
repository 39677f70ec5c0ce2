SELECT address_key, zip_key, count(*) AS n_companies, first(id ORDER BY created_at, id) AS first_id,
       min(created_at) AS first_created, max(created_at) AS last_created
FROM company_sites
WHERE in_table AND address_key IS NOT NULL AND zip_key IS NOT NULL
GROUP BY address_key, zip_key
HAVING count(*) > 1
