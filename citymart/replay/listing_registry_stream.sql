SELECT id, min(ds) OVER listing AS first_ds, ds AS last_ds, count(DISTINCT ds) OVER listing AS n_extracts,
       host_id, city, ds = max(ds) OVER () AS online
FROM listing_snapshots
WINDOW listing AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ds DESC, updated_date DESC NULLS LAST, host_id, city NULLS LAST) = 1
