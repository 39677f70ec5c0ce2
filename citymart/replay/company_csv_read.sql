SELECT upload_id, record_no,
       CASE WHEN id NOT IN (SELECT marker FROM missing_markers) THEN id END AS id,
       CASE WHEN address NOT IN (SELECT marker FROM missing_markers) THEN address END AS address,
       CASE WHEN city NOT IN (SELECT marker FROM missing_markers) THEN city END AS city,
       nullif(zip, '') AS zip,
       CASE WHEN created_at NOT IN (SELECT marker FROM missing_markers) THEN created_at END AS created_at
FROM upload_records
