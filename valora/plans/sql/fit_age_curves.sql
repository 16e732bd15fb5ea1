-- uses: age_weighted_means
-- Unweighted least-squares quadratic through each group's per-age means (3 ages at least), in centred powers.
WITH d AS (SELECT grp, CAST(past_age AS DOUBLE) AS a, mean_mf AS y FROM age_weighted_means),
s AS (SELECT grp, avg(a) AS sa, count(*) AS n FROM d GROUP BY grp),
z AS (SELECT d.grp, d.a - s.sa AS u, (d.a - s.sa) * (d.a - s.sa) AS v, d.y FROM d JOIN s USING (grp)),
m AS (SELECT grp, avg(u) AS mu, avg(v) AS mv, avg(y) AS my FROM z GROUP BY grp),
c AS (
  SELECT z.grp, sum((u - mu) * (u - mu)) AS suu, sum((u - mu) * (v - mv)) AS suv, sum((v - mv) * (v - mv)) AS svv,
    sum((u - mu) * (y - my)) AS suy, sum((v - mv) * (y - my)) AS svy, any_value(m.mu) AS mu, any_value(m.mv) AS mv, any_value(m.my) AS my
  FROM z JOIN m USING (grp) GROUP BY z.grp
),
sol AS (
  SELECT grp, mu, mv, my, (suy * svv - suv * svy) / (suu * svv - suv * suv) AS b1, (suu * svy - suv * suy) / (suu * svv - suv * suv) AS b2
  FROM c
),
raw AS (SELECT grp, my - b1 * mu - b2 * mv AS b0, b1, b2 FROM sol)
SELECT r.grp, CAST(s.n AS BIGINT) AS n_ages, r.b0 - r.b1 * s.sa + r.b2 * s.sa * s.sa AS c0, r.b1 - 2 * r.b2 * s.sa AS c1, r.b2 AS c2
FROM raw r JOIN s USING (grp)
WHERE s.n >= 3
