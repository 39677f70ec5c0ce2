-- The last value of each name in every export line that is one JSON object; a null name for {}.
-- DuckDB's parser also takes trailing commas, NaN and Infinity, so those are looked for outside strings.
WITH objects AS (
    SELECT line_id, ds,
           CASE WHEN NOT json_valid(line) THEN NULL
                WHEN regexp_matches(regexp_replace(line, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[]}]|nan|inf')
                    THEN NULL
                WHEN json_type(line) = 'OBJECT' THEN line END AS object
    FROM listing_exports
)
SELECT line_id, ds, member.key AS field, member.type AS kind, member.value AS json, member.value ->> '$' AS text
FROM objects LEFT JOIN json_each(object) AS member ON true
WHERE object IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id, member.key ORDER BY member.id DESC) = 1
