-- Lloyd's algorithm in which every part is compared with every entry of its codebook.
WITH RECURSIVE usable AS (
    SELECT row_number() OVER (ORDER BY vec_id NULLS LAST, embedding) AS place, vec_id, label, len(embedding) AS length,
           [floor(4096 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), components AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY place) - 1 AS seed, place, axis // (length // 8) AS part, axis, x
    FROM (SELECT place, length, unnest(range(length)) AS axis, unnest(point) AS x FROM usable)
    WHERE length = (SELECT length FROM usable WHERE length > 0 AND length % 8 = 0
                    GROUP BY length ORDER BY count(*) DESC, length LIMIT 1)
), codebooks(step, part, entry, axis, x) AS (
    SELECT 0, part, seed, axis, x FROM components WHERE seed < 16
    UNION ALL
    SELECT step + 1, part, entry, axis, coalesce(mean, x)
    FROM codebooks
    LEFT JOIN (SELECT entry, axis, floor(sum(x) / count(*))::BIGINT AS mean
               FROM components
               JOIN (SELECT place, part, arg_min(entry, (distance, entry)) AS entry
                     FROM (SELECT place, part, entry, sum((one.x - book.x) * (one.x - book.x)) AS distance
                           FROM components one JOIN codebooks book USING (part, axis) GROUP BY ALL)
                     GROUP BY place, part) USING (place, part)
               GROUP BY entry, axis) USING (entry, axis)
    WHERE step < 6
), coded AS (
    SELECT place, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM (SELECT place, part, entry, sum((one.x - book.x) * (one.x - book.x)) AS distance
          FROM components one JOIN codebooks book USING (part, axis) WHERE step = 6 GROUP BY place, part, entry
          QUALIFY row_number() OVER (PARTITION BY place, part ORDER BY distance, entry) = 1)
    GROUP BY place
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(coalesce(string_agg(x::VARCHAR, ',' ORDER BY part, entry, axis), ''))
        FROM codebooks WHERE step = 6) AS codebooks_sha256
FROM usable LEFT JOIN coded USING (place)
