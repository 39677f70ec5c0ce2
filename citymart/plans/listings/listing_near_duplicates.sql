WITH flats AS (
    SELECT id, lon, lat, list_distinct(regexp_extract_all(lower(name), '[\p{L}\p{Nd}]+')) AS words FROM located_listings
), near AS (
    SELECT a.id AS id_a, b.id AS id_b, len(list_intersect(a.words, b.words)) AS shared,
           shared / (len(a.words) + len(b.words) - shared) AS similarity
    FROM flats AS a JOIN flats AS b ON b.lat BETWEEN a.lat - 0.0005 AND a.lat + 0.0005
    WHERE a.id < b.id AND len(a.words) > 0
      AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
              + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 0.05
)
SELECT id_a, id_b, max(similarity) AS similarity FROM near WHERE similarity >= 0.8 GROUP BY id_a, id_b
