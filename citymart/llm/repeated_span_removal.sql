-- Every window of 35 words is spelt out and counted. A word goes if a repeated one starts at most 34 words before it.
WITH split AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS number, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT number, generate_subscripts(words, 1) AS place, unnest(words) AS word,
           unnest([array_to_string(words[start:start + 34], ' ') FOR start IN range(1, len(words) - 33)]) AS passage
    FROM split
), repeats AS (
    SELECT passage FROM windows WHERE passage IS NOT NULL GROUP BY passage HAVING count(*) > 1
), judged AS (
    SELECT number, place, word,
           count(repeats.passage) OVER (PARTITION BY number ORDER BY place ROWS 34 PRECEDING) > 0 AS removed
    FROM windows LEFT JOIN repeats USING (passage)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (number) GROUP BY number, doc_id
