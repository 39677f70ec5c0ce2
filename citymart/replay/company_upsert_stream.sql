-- The stream ends where merging the files day by day does.
SELECT * FROM company_file_upsert
