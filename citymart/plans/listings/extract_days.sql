-- The days with an extract, each with its neighbours among them.
SELECT ds, lag(ds) OVER (ORDER BY ds) AS previous_ds, lead(ds) OVER (ORDER BY ds) AS next_ds
FROM listing_snapshots
GROUP BY ds
