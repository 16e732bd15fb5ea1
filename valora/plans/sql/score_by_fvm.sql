-- uses: training_pairs
SELECT grp, fvm, CAST(count(*) AS BIGINT) AS n, avg(mf) AS mean_mf,
  (SELECT avg(mf) FROM training_pairs b WHERE b.grp = a.grp) AS group_mean
FROM training_pairs a GROUP BY grp, fvm
