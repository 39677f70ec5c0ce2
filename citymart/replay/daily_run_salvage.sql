-- Each day's companies from the accepted files alone, and from all good records. A mart is restated if they differ.
WITH rejected AS (
    SELECT ds, count(*) AS n_quarantined FROM judged_records WHERE is_bad GROUP BY ds
), sent AS (
    SELECT id, city_key, updated_at, NULL AS sent_on, true AS is_accepted FROM keyed_companies
    UNION ALL
    SELECT id_value, CASE WHEN city NOT IN (SELECT marker FROM missing_markers) THEN upper(replace(city, 'ß', 'SS')) END,
           NULL, ds, ds NOT IN (SELECT ds FROM rejected)
    FROM judged_records WHERE NOT is_bad
), served AS (
    SELECT ds, is_repaired, city_key,
           updated_at IS NOT NULL OR count(*) OVER (PARTITION BY ds, is_repaired, id) > 1 AS is_updated
    FROM (SELECT ds, unnest([false, true]) AS is_repaired FROM daily_run_restart)
    JOIN sent ON sent_on IS NULL OR sent_on <= ds AND (is_repaired OR is_accepted)
    QUALIFY row_number() OVER (PARTITION BY ds, is_repaired, id ORDER BY sent_on DESC NULLS LAST) = 1
), cities AS (
    SELECT ds, count(*) FILTER (NOT is_repaired) AS n_before, count(*) FILTER (is_repaired) AS n_after,
           count(*) FILTER (is_repaired AND is_updated) AS n_updated
    FROM served GROUP BY ds, city_key
)
SELECT ds, coalesce(n_quarantined, 0) AS n_quarantined,
       coalesce(sum(n_before), 0)::BIGINT AS company_rows_before,
       coalesce(sum(n_after), 0)::BIGINT AS company_rows,
       coalesce(sum(n_updated), 0)::BIGINT AS updated_rows,
       coalesce(sum(n_after), 0)::BIGINT AS mart_customers,
       coalesce(bool_or(n_before <> n_after), false) AND rejected.n_quarantined IS NULL AS mart_restated
FROM (SELECT ds FROM daily_run_restart) LEFT JOIN cities USING (ds) LEFT JOIN rejected USING (ds)
GROUP BY ds, rejected.n_quarantined
