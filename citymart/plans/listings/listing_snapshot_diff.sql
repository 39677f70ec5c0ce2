WITH states AS (
    SELECT ds, id,
           list_sort(list(DISTINCT {'host': host_id, 'name': name, 'city': city, 'room': room_type,
               'nights': minimum_nights})) AS state
    FROM listing_snapshots
    GROUP BY ds, id
), current AS (
    SELECT ds, previous_ds, id, state AS new FROM states JOIN extract_days USING (ds) WHERE previous_ds IS NOT NULL
), earlier AS (
    SELECT next_ds AS ds, ds AS previous_ds, id, state AS old
    FROM states JOIN extract_days USING (ds) WHERE next_ds IS NOT NULL
)
SELECT ds, id, previous_ds,
       CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM current FULL JOIN earlier USING (ds, previous_ds, id)
WHERE old IS DISTINCT FROM new
