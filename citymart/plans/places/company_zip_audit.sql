SELECT id, nullif(c.zip_clean, '') AS zip_clean,
       CASE WHEN coalesce(c.zip_clean, '') = '' THEN 'missing'
            WHEN NOT regexp_full_match(c.zip_clean, '[0-9]{5}') THEN 'malformed'
            WHEN c.zip_clean NOT IN (SELECT zip FROM postal_codes) THEN 'unknown'
            WHEN coalesce(trim(city, ' '), '') = '' THEN 'no_city'
            WHEN EXISTS (SELECT 1 FROM keyed_directory AS d
                         WHERE d.zip = c.zip_clean AND trim(d.city_key, ' ') = trim(c.city_key, ' ')) THEN 'ok'
            ELSE 'mismatch' END AS status
FROM keyed_companies AS c
