-- Every field of every upload, with its record's number (0 for the header) and its place in the record.
-- A token is a field and what ends it; the tokens of a file with an unclosed quote leave a gap.
WITH texts AS (
    SELECT upload_id, regexp_replace(content, '^\x{FEFF}', '') || chr(13) || chr(10) AS text FROM company_uploads
), cut AS (
    SELECT upload_id, text,
           regexp_extract_all(text, '(?:"(?:[^"]|"")*"(?:[^",\n][^,\n]*?)??|(?:[^",\n][^,\n]*?)??)(?:,|\r?\n)')
               AS tokens
    FROM texts
), tokens AS (
    SELECT upload_id, array_to_string(tokens, '') = text AS is_closed,
           unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position
    FROM cut
), lines AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS raw,
           count(*) FILTER (ends_with(token, chr(10)))
               OVER (PARTITION BY upload_id ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens
), filled AS (
    SELECT * FROM lines QUALIFY raw <> '' OR count(*) OVER (PARTITION BY upload_id, line) > 1 OR NOT is_closed
)
SELECT upload_id, is_closed,
       dense_rank() OVER (PARTITION BY upload_id ORDER BY line) - 1 AS record_no,
       row_number() OVER (PARTITION BY upload_id, line ORDER BY position) AS place,
       CASE WHEN starts_with(raw, '"')
            THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)"', 1), '""', '"')
                || regexp_replace(raw, '^"(?:[^"]|"")*"', '')
            ELSE raw END AS value
FROM filled
