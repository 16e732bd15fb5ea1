-- uses: training_pairs
-- In-sample fit quality of a line, a quadratic and a games-weighted quadratic of mf on fvm per group (Ds rows only in Dd).
WITH p AS (SELECT grp, CAST(fvm AS DOUBLE) AS x, mf AS y, pg FROM training_pairs WHERE grp <> 'Ds' AND pg >= 22),
ok AS (SELECT grp FROM p GROUP BY grp HAVING count(*) >= 3 AND count(DISTINCT x) >= 3),
d AS (
  SELECT 'linear' AS model, p.grp, x AS a, 0.0 AS b, y, 1.0 AS w FROM p JOIN ok USING (grp)
  UNION ALL SELECT 'quadratic', p.grp, x, x * x, y, 1.0 FROM p JOIN ok USING (grp)
  UNION ALL SELECT 'quadratic_weighted', p.grp, x, x * x, y, power(least(greatest(CAST(pg AS DOUBLE), 0), 38), 2) FROM p JOIN ok USING (grp)
),
m AS (SELECT model, grp, sum(w * a) / sum(w) AS ma, sum(w * b) / sum(w) AS mb, sum(w * y) / sum(w) AS my FROM d GROUP BY 1, 2),
s AS (
  SELECT model, grp, sum(w * (a - ma) * (a - ma)) AS saa, sum(w * (a - ma) * (b - mb)) AS sab, sum(w * (b - mb) * (b - mb)) AS sbb,
    sum(w * (a - ma) * (y - my)) AS say, sum(w * (b - mb) * (y - my)) AS sby
  FROM d JOIN m USING (model, grp) GROUP BY 1, 2
),
sol AS (
  SELECT m.*, CASE WHEN s.model = 'linear' THEN s.say / s.saa ELSE (say * sbb - sab * sby) / (saa * sbb - sab * sab) END AS ca,
    CASE WHEN s.model = 'linear' THEN 0.0 ELSE (saa * sby - sab * say) / (saa * sbb - sab * sab) END AS cb
  FROM s JOIN m USING (model, grp)
),
f AS (SELECT d.model, d.grp, d.y, sol.my + sol.ca * (d.a - sol.ma) + sol.cb * (d.b - sol.mb) AS pred FROM d JOIN sol USING (model, grp))
SELECT grp, model, CAST(count(*) AS BIGINT) AS n,
  CASE WHEN var_pop(pred) > 0 AND var_pop(y) > 0 THEN corr(pred, y) END AS r,
  avg(abs(pred - y)) AS mae, sqrt(avg((pred - y) * (pred - y))) AS rmse
FROM f GROUP BY grp, model
