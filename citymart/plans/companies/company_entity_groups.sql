WITH RECURSIVE sites AS (
    SELECT DISTINCT id, address_key, zip_key FROM company_sites
), links AS (
    SELECT DISTINCT a.id AS a, b.id AS b FROM sites AS a JOIN sites AS b USING (address_key, zip_key) WHERE a.id <> b.id
), reached (id, origin) AS (
    SELECT id, id FROM sites WHERE id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = id WHERE b > origin
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size FROM reached GROUP BY id
