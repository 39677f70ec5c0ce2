-- company_batches with the mart's city. DuckDB's upper() alone would not turn a sharp s into SS.
SELECT *, upper(replace(city, 'ß', 'SS')) AS city_key FROM company_batches
