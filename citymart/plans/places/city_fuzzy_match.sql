-- DuckDB's levenshtein() counts bytes, so each of the directory's characters is first given a single
-- byte, and all other characters one more.
WITH towns AS (
    SELECT DISTINCT trim(city_key, ' ') AS name FROM keyed_directory WHERE trim(city_key, ' ') <> ''
), unknown AS (
    SELECT trim(city_key, ' ') AS name, count(*) AS n_rows
    FROM mart_members
    WHERE name <> '' AND name NOT IN (SELECT name FROM towns)
    GROUP BY name
), alphabet AS (
    SELECT list(DISTINCT letter) AS letters FROM (SELECT unnest(string_split(name, '')) AS letter FROM towns)
), coded AS (
    SELECT name, n_rows,
           array_to_string([chr(coalesce(list_position(letters, letter), 127))
               FOR letter IN string_split(name, '')], '') AS code
    FROM (SELECT name, n_rows FROM unknown UNION ALL SELECT name, NULL FROM towns), alphabet
), near AS (
    SELECT typed.name, town.name AS suggestion, levenshtein(typed.code, town.code)::INT AS distance
    FROM coded AS typed JOIN coded AS town ON abs(length(typed.code) - length(town.code)) <= 2
    WHERE typed.n_rows IS NOT NULL AND town.n_rows IS NULL AND distance <= 2
    QUALIFY row_number() OVER (PARTITION BY typed.name ORDER BY distance, suggestion) = 1
)
SELECT name AS city, n_rows, suggestion, distance FROM unknown LEFT JOIN near USING (name)
