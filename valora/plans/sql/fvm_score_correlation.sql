-- uses: training_pairs
SELECT grp, season, CAST(count(*) AS BIGINT) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(fvm) > 0 AND var_pop(mf) > 0 THEN corr(fvm, mf) END AS r
FROM training_pairs GROUP BY grp, season
