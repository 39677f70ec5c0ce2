WITH files AS (
    SELECT try_cast(file_name[:10] AS DATE) AS ds, arrived_at, header
    FROM company_files
    WHERE regexp_full_match(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv') AND file_name NOT LIKE '0000%'
), days AS (
    SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM files
)
SELECT days.ds, strftime(days.ds, '%Y-%m-%d.csv') AS file_key, strftime(days.ds, '%Y%m%d') AS folder_key,
       header IS NOT NULL AS has_batch,
       CASE WHEN header IS NULL THEN 'no_file'
            WHEN header = '' THEN 'zero_byte'
            WHEN arrived_at > (days.ds + 1) + TIME '12:00:00' THEN 'late'
            ELSE 'on_time' END AS status,
       (days.ds - max(files.ds) OVER (ORDER BY days.ds))::INT AS days_since_file
FROM days LEFT JOIN files ON files.ds = days.ds
