-- The records of readable uploads, with their fields bound by the header.
WITH header AS (
    SELECT upload_id, value AS name, min(place) AS place FROM upload_fields WHERE record_no = 0 GROUP BY ALL
)
SELECT upload_id, record_no,
       max(value) FILTER (name = 'id') AS id,
       max(value) FILTER (name = 'address') AS address,
       max(value) FILTER (name = 'city') AS city,
       max(value) FILTER (name = 'zip') AS zip,
       max(value) FILTER (name = 'created_at') AS created_at
FROM upload_fields JOIN upload_faults USING (upload_id) LEFT JOIN header USING (upload_id, place)
WHERE fault IS NULL AND record_no > 0
GROUP BY upload_id, record_no
