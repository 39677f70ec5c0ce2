WITH present AS (
    SELECT id, ds, next_ds, coalesce(lag(ds) OVER (PARTITION BY id ORDER BY ds) <> previous_ds, true) AS starts
    FROM (SELECT DISTINCT id, ds FROM listing_snapshots) JOIN extract_days USING (ds)
), spells AS (
    SELECT id, spell, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS n_extracts,
           last(next_ds ORDER BY ds) AS gone_ds
    FROM (SELECT *, (sum(starts::INT) OVER (PARTITION BY id ORDER BY ds))::INT AS spell FROM present)
    GROUP BY id, spell
)
SELECT *, (first_ds - lag(gone_ds) OVER (PARTITION BY id ORDER BY spell))::INT AS days_away FROM spells
