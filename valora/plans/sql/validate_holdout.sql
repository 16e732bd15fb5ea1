-- uses: _fit_lines, training_pairs, available_seasons, _major_of_group
-- Hold-out errors of lines fitted without the newest index season, per group and pooled per config.
WITH h AS (SELECT max(season) FILTER (WHERE held_out) AS s FROM available_seasons),
scored AS (
  SELECT l.config, l.grp, p.mf,
    l.slope * CASE WHEN c.transform = 'sqrt' THEN sqrt(p.fvm) ELSE CAST(p.fvm AS DOUBLE) END + l.intercept AS pred
  FROM training_pairs p JOIN _fit_lines l ON l.grp = p.grp AND l.scope = 'train'
  JOIN _major_of_group g ON g.grp = p.grp JOIN tuning_candidates c ON c.config = l.config AND c.major = g.major
  WHERE p.season = (SELECT s FROM h)
),
enough AS (SELECT config, grp FROM scored GROUP BY 1, 2 HAVING count(*) >= 5),
kept AS (SELECT s.* FROM scored s JOIN enough USING (config, grp))
SELECT config, grp, CAST(count(*) AS BIGINT) AS n, avg(abs(pred - mf)) AS mae, sqrt(avg((pred - mf) * (pred - mf))) AS rmse,
  CASE WHEN count(*) >= 2 AND var_pop(pred) > 0 AND var_pop(mf) > 0 THEN corr(pred, mf) END AS r
FROM kept GROUP BY GROUPING SETS ((config, grp), (config))
