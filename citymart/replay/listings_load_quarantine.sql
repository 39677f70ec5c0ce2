SELECT * EXCLUDE (country, reason) FROM typed_export_lines WHERE reason IS NULL
