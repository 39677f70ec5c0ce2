-- Every pair of documents that share a 3-word shingle is compared, and links are followed to their end.
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents WHERE doc_id IS NOT NULL
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[place:place + 2], ' ') FOR place IN range(1, greatest(len(words) - 1, 2))])
               AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM (SELECT DISTINCT doc_id FROM split) LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
          FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
          GROUP BY ALL)
    JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * shared >= 90 * (one.n_shingles + other.n_shingles - shared)
), reached(doc_id, reaches) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT b, reaches FROM reached JOIN links ON a = doc_id WHERE reaches < b
)
SELECT doc_id, n_shingles,
       (SELECT min(reaches) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes
