-- Each day's companies without the files of every third day, and with them. A mart is restated if they differ.
WITH served AS (
    SELECT ds, is_caught_up, id, city_key
    FROM (SELECT ds, unnest([false, true]) AS is_caught_up FROM daily_run_restart)
    JOIN (SELECT id, city_key, NULL AS sent_on FROM keyed_companies
          UNION ALL
          SELECT id, upper(replace(city, 'ß', 'SS')), created_at FROM company_staging_load)
        ON sent_on IS NULL OR sent_on <= ds AND (is_caught_up OR day(sent_on) % 3 <> 0)
    QUALIFY row_number() OVER (PARTITION BY ds, is_caught_up, id ORDER BY sent_on DESC NULLS LAST) = 1
), cities AS (
    SELECT ds, count(*) FILTER (NOT is_caught_up) AS n_before, count(*) FILTER (is_caught_up) AS n_after
    FROM served GROUP BY ds, city_key
)
SELECT ds, coalesce(sum(n_before), 0)::BIGINT AS company_rows_before, company_rows, updated_rows, mart_rows,
       coalesce(bool_or(n_before <> n_after), false) AND day(ds) % 3 <> 0
           AND ds NOT IN (SELECT ds FROM judged_records WHERE is_bad) AS mart_restated
FROM daily_run_restart LEFT JOIN cities USING (ds)
GROUP BY ds, company_rows, updated_rows, mart_rows
