-- Every export line with its typed fields, and the reason why it is unusable if it is.
WITH leaves AS (
    SELECT line_id, field, kind, text FROM export_fields
    UNION ALL
    (SELECT line_id, 'coordinates.' || member.key, member.type, member.value ->> '$'
     FROM (SELECT line_id, json FROM export_fields WHERE field = 'coordinates' AND kind = 'OBJECT') AS nested,
          json_each(nested.json) AS member
     QUALIFY row_number() OVER (PARTITION BY line_id, member.key ORDER BY member.id DESC) = 1)
), judged AS (
    SELECT *,
           CASE WHEN kind = 'NULL' THEN true
                WHEN field IN ('id', 'host_id', 'minimum_nights', 'number_of_reviews',
                               'calculated_host_listings_count', 'availability_365')
                    THEN regexp_full_match(text, ' *[+-]?[0-9]+ *') AND try_cast(text AS BIGINT) IS NOT NULL
                WHEN field IN ('reviews_per_month', 'coordinates.lon', 'coordinates.lat')
                    THEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                WHEN field IN ('last_review', 'updated_date')
                    THEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        AND try_cast(text AS DATE) >= DATE '0001-01-01'
                WHEN field IN ('name', 'neighbourhood', 'room_type', 'city', 'column_19', 'column_20')
                    THEN kind NOT IN ('OBJECT', 'ARRAY')
                WHEN field = 'coordinates' THEN kind = 'OBJECT'
                ELSE true END AS fits
    FROM leaves
), typed AS (
    SELECT line_id,
           bool_and(coalesce(fits, false)) AS fits,
           try_cast(max(text) FILTER (field = 'id') AS BIGINT) AS id,
           max(text) FILTER (field = 'name') AS name,
           try_cast(max(text) FILTER (field = 'host_id') AS BIGINT) AS host_id,
           max(text) FILTER (field = 'neighbourhood') AS neighbourhood,
           max(text) FILTER (field = 'room_type') AS room_type,
           try_cast(max(text) FILTER (field = 'minimum_nights') AS BIGINT) AS minimum_nights,
           try_cast(max(text) FILTER (field = 'number_of_reviews') AS BIGINT) AS number_of_reviews,
           try_cast(max(text) FILTER (field = 'last_review') AS DATE) AS last_review,
           try_cast(max(text) FILTER (field = 'reviews_per_month') AS DOUBLE) AS reviews_per_month,
           try_cast(max(text) FILTER (field = 'calculated_host_listings_count') AS BIGINT)
               AS calculated_host_listings_count,
           try_cast(max(text) FILTER (field = 'availability_365') AS BIGINT) AS availability_365,
           try_cast(max(text) FILTER (field = 'updated_date') AS DATE) AS updated_date,
           max(text) FILTER (field = 'city') AS city,
           max(text) FILTER (field = 'column_19') AS column_19,
           try_cast(max(text) FILTER (field = 'coordinates.lon') AS DOUBLE) AS lon,
           try_cast(max(text) FILTER (field = 'coordinates.lat') AS DOUBLE) AS lat,
           max(text) FILTER (field = 'column_20') AS column_20
    FROM judged
    GROUP BY line_id
)
SELECT line_id, ds, country, typed.* EXCLUDE (line_id, fits),
       CASE WHEN fits IS NULL THEN 'malformed'
            WHEN NOT fits THEN 'bad_type'
            WHEN id IS NULL THEN 'missing_id'
            WHEN host_id IS NULL THEN 'missing_host_id' END AS reason
FROM listing_exports LEFT JOIN typed USING (line_id)
