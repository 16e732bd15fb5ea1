-- uses: rate_players
SELECT role, CAST(count(*) AS BIGINT) AS n, avg(expmf) AS mean, CASE WHEN count(*) >= 2 THEN stddev_samp(expmf) END AS std,
  quantile_cont(expmf, 0.05) AS p5, quantile_cont(expmf, 0.95) AS p95
FROM rate_players WHERE expmf IS NOT NULL GROUP BY role
