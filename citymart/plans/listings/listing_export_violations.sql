SELECT line_id, ds, country, reason, country IS NOT DISTINCT FROM 'France' AS blocks_load
FROM typed_export_lines
WHERE reason IS NOT NULL
