-- Each company's row in the table (with a null ds) and in every batch, beside its row before that.
SELECT *, lag(id) OVER in_order IS NULL AS is_new,
       lag(address) OVER in_order AS old_address, lag(city) OVER in_order AS old_city,
       lag(zip) OVER in_order AS old_zip, lag(city_key) OVER in_order AS old_city_key,
       address IS DISTINCT FROM old_address OR city IS DISTINCT FROM old_city OR zip IS DISTINCT FROM old_zip AS differs
FROM (SELECT id, address, city, zip, city_key, NULL AS ds, coalesce(updated_at, created_at) AS since
      FROM keyed_companies
      UNION ALL
      SELECT id, address, city, zip, city_key, created_at, created_at FROM keyed_batches)
WINDOW in_order AS (PARTITION BY id ORDER BY ds NULLS FIRST)
