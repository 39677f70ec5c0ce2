WITH days AS (
    SELECT DISTINCT created_at AS ds FROM company_batches
), marts AS (
    SELECT ds, count(*) AS mart_rows, sum(nb_customers)::BIGINT AS mart_customers FROM monitoring_backfill GROUP BY ds
)
SELECT ds,
       (SELECT count(*) FROM company_batch_merge WHERE created_at = ds) AS n_created,
       (SELECT count(*) FROM company_batch_merge WHERE updated_at = ds) AS n_updated,
       mart_rows, mart_customers
FROM days JOIN marts USING (ds)
