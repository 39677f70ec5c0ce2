WITH extracts AS (SELECT * FROM typed_export_lines WHERE country = 'France')
SELECT * EXCLUDE (line_id, country, reason)
FROM extracts
WHERE ds = (SELECT max(ds) FROM (SELECT ds FROM extracts GROUP BY ds HAVING count(reason) = 0))
