-- uses: training_pairs, _major_of_group
-- Every training pair under every candidate config of its group's major role, with the fitted x.
SELECT c.config, c.method, p.grp, p.season, p.fvm, p.mf AS y, p.pg,
  CASE WHEN c.transform = 'sqrt' THEN sqrt(CASE WHEN c.cap IS NULL THEN p.fvm ELSE least(p.fvm, c.cap) END)
       ELSE CAST(CASE WHEN c.cap IS NULL THEN p.fvm ELSE least(p.fvm, c.cap) END AS DOUBLE) END AS x,
  power(least(greatest(CAST(p.pg AS DOUBLE), 0), 38), 2) AS w
FROM training_pairs p JOIN _major_of_group g ON g.grp = p.grp JOIN tuning_candidates c ON c.major = g.major
