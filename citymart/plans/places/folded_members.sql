-- Both tables as one, with each city's folded name.
SELECT *, nullif(trim(regexp_replace(strip_accents(city_key), '[^\p{L}\p{Nd}]+', ' ', 'g'), ' '), '') AS folded
FROM mart_members
