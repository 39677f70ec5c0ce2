WITH cohorts AS (
    SELECT id, min(ds) AS cohort_ds FROM listing_snapshots GROUP BY id
)
SELECT cohort_ds, days.ds, count(*) AS cohort_size, count(present.id) AS n_online, n_online / cohort_size AS retention
FROM cohorts
JOIN extract_days AS days ON days.ds >= cohort_ds
LEFT JOIN (SELECT DISTINCT id, ds FROM listing_snapshots) AS present ON present.id = cohorts.id AND present.ds = days.ds
GROUP BY cohort_ds, days.ds
