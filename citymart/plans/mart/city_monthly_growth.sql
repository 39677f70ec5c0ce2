WITH joined AS (
    SELECT city_key, date_trunc('month', created_at)::DATE AS joined FROM keyed_companies
), months AS (
    SELECT city_key,
           unnest(generate_series(min(joined), (SELECT max(joined) FROM joined), INTERVAL 1 MONTH))::DATE AS month
    FROM joined
    GROUP BY city_key
)
SELECT months.city_key AS city, month,
       count(*) FILTER (joined = month) AS n_new, count(*) AS n_total,
       n_new / nullif(count(*) FILTER (joined < month), 0) AS growth
FROM months JOIN joined ON joined.city_key IS NOT DISTINCT FROM months.city_key AND joined <= month
GROUP BY months.city_key, month
