WITH RECURSIVE points AS (
    SELECT id, host_id, floor(lon * 100)::BIGINT AS x, floor(lat * 100)::BIGINT AS y FROM located_listings
), dense AS (
    SELECT x, y FROM points GROUP BY x, y HAVING count(DISTINCT id) >= 3
), reached (x, y, origin) AS (
    SELECT x, y, [x, y] FROM dense
    UNION
    SELECT dense.x, dense.y, origin
    FROM reached JOIN dense ON abs(dense.x - reached.x) <= 1 AND abs(dense.y - reached.y) <= 1
    WHERE [dense.x, dense.y] > origin
)
SELECT origin[1] AS cell_x, origin[2] AS cell_y, count(DISTINCT (x, y)) AS n_cells,
       count(DISTINCT id) AS nb_listings, count(DISTINCT host_id) AS nb_hosts
FROM points JOIN (SELECT x, y, min(origin) AS origin FROM reached GROUP BY x, y) USING (x, y)
GROUP BY origin
