-- Every shingle of every item is looked up among all runs of as many words in the documents.
WITH split AS (
    SELECT is_item, id, row_number() OVER (ORDER BY is_item, id, text) AS number,
           regexp_extract_all(lower(text), '[^\x09-\x0D [:punct:]\x{A0}\x{A1}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), items AS (
    SELECT DISTINCT id AS item_id, width,
           list_sort(list_distinct(
               [array_to_string(words[place:place + width - 1], ' ') FOR place IN range(1, len(words) - width + 2)]
           )) AS shingles
    FROM (SELECT *, least(len(words), 5) AS width FROM split WHERE is_item AND len(words) > 0)
), wanted AS (
    SELECT item_id, hash(shingles) AS version, len(shingles) AS size, unnest(shingles) AS shingle FROM items
), held AS (
    SELECT DISTINCT number, id AS doc_id,
           unnest([array_to_string(words[place:place + width - 1], ' ') FOR place IN range(1, len(words) - width + 2)])
               AS shingle
    FROM split JOIN (SELECT DISTINCT width FROM items) ON NOT is_item AND len(words) >= width
), matches AS (
    SELECT doc_id, item_id, count(*) / size AS containment
    FROM held JOIN wanted USING (shingle)
    GROUP BY number, doc_id, item_id, version, size HAVING 100 * count(*) >= 80 * size
), by_document AS (
    SELECT doc_id, count(*) AS n_items, first(item_id ORDER BY containment DESC, item_id NULLS FIRST) AS item_id,
           max(containment) AS containment
    FROM matches GROUP BY doc_id
)
SELECT doc_id, n_items IS NOT NULL AS contaminated, coalesce(n_items, 0) AS n_items, item_id,
       coalesce(containment, 0) AS containment
FROM documents LEFT JOIN by_document USING (doc_id)
