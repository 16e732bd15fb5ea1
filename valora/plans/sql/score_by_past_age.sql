-- uses: age_points
SELECT grp, past_age, CAST(count(*) AS BIGINT) AS n, avg(mf) AS mean_mf,
  (SELECT avg(mf) FROM age_points b WHERE b.grp = a.grp) AS group_mean
FROM age_points a GROUP BY grp, past_age
