WITH sets AS (
    SELECT days.ds, city_key,
           coalesce(list(DISTINCT id) FILTER (rows.ds = days.ds), []) AS new,
           coalesce(list(DISTINCT id) FILTER (rows.ds = previous_ds), []) AS old
    FROM extract_days AS days JOIN keyed_snapshots AS rows ON rows.ds IN (days.ds, previous_ds)
    WHERE previous_ds IS NOT NULL
    GROUP BY days.ds, city_key
)
SELECT ds, city_key AS city, len(new) AS nb_listings, len(old) AS nb_previous,
       len(new) - len(list_intersect(new, old)) AS n_added, len(old) - len(list_intersect(new, old)) AS n_removed,
       abs(len(new) - len(old)) >= 5 AND 4 * abs(len(new) - len(old)) >= len(old) AS alert
FROM sets
