SELECT id_value AS id,
       CASE WHEN address NOT IN (SELECT marker FROM missing_markers) THEN address END AS address,
       CASE WHEN city NOT IN (SELECT marker FROM missing_markers) THEN city END AS city,
       nullif(zip, '') AS zip,
       ds AS created_at
FROM judged_records
WHERE ds NOT IN (SELECT ds FROM judged_records WHERE is_bad)
