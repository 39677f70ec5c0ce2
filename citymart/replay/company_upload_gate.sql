WITH named AS (
    SELECT *, CASE WHEN regexp_full_match(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv') AND file_name NOT LIKE '0000%'
                   THEN try_cast(file_name[:10] AS DATE) END AS ds
    FROM upload_faults
), counted AS (
    SELECT upload_id, ds, fault, count(record_no) AS n_records,
           count(id_value) AS n_valid, count(DISTINCT id_value) AS n_ids,
           count(*) FILTER (created_at = strftime(ds, '%Y-%m-%d')) AS n_dated
    FROM named
    LEFT JOIN (SELECT *,
                      CASE WHEN regexp_full_match(id, ' *[+-]?[0-9]+ *')
                           THEN try_cast(trim(id) AS BIGINT) END AS id_value
               FROM upload_records) USING (upload_id)
    GROUP BY upload_id, ds, fault
)
SELECT upload_id, ds,
       CASE WHEN ds IS NULL THEN 'bad_name'
            WHEN fault IS NOT NULL THEN fault
            WHEN n_valid < n_records THEN 'invalid_id'
            WHEN n_ids < n_records THEN 'duplicate_id'
            WHEN n_dated < n_records THEN 'wrong_date'
            ELSE 'accepted' END AS verdict,
       CASE WHEN ds IS NOT NULL AND fault IS NULL THEN n_records END AS n_records
FROM counted
