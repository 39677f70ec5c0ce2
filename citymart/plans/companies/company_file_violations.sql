SELECT record_id,
       CASE WHEN id IS NULL OR id IN (SELECT marker FROM missing_markers) THEN 'missing_id'
            WHEN id_value IS NULL THEN 'invalid_id'
            ELSE 'duplicate_id' END AS rule,
       ds, id AS value
FROM judged_records
WHERE id_value IS NULL OR is_repeated
UNION ALL
SELECT record_id, 'wrong_date', ds, created_at FROM judged_records WHERE is_misdated
