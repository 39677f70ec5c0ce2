-- companies with the mart's city and the cleaned zip.
SELECT *,
       upper(replace(city, 'ß', 'SS')) AS city_key,
       CASE WHEN regexp_full_match(replace(zip, ' ', ''), '[0-9]{4}') THEN '0' ELSE '' END
           || replace(zip, ' ', '') AS zip_clean
FROM companies
