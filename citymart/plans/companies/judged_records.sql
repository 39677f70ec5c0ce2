-- Every company record with its id by value and the rules that it breaks.
WITH valued AS (
    SELECT *, CASE WHEN regexp_full_match(id, ' *[+-]?[0-9]+ *') THEN try_cast(trim(id) AS BIGINT) END AS id_value
    FROM company_records
)
SELECT *,
       count(id_value) OVER (PARTITION BY ds, id_value) > 1 AS is_repeated,
       created_at IS DISTINCT FROM strftime(ds, '%Y-%m-%d') AS is_misdated,
       id_value IS NULL OR is_repeated OR is_misdated AS is_bad
FROM valued
