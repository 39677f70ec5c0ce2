-- Each upload with the reason why it cannot be read, if any.
SELECT upload_id, any_value(file_name) AS file_name,
       CASE WHEN count(place) = 0 THEN 'empty'
            WHEN NOT bool_and(is_closed) OR max(place) > max(place) FILTER (record_no = 0) THEN 'malformed'
            WHEN count(DISTINCT value) FILTER (record_no = 0 AND value
                IN ('id', 'address', 'city', 'zip', 'created_at')) < 5
                THEN 'missing_column' END AS fault
FROM company_uploads LEFT JOIN upload_fields USING (upload_id)
GROUP BY upload_id
