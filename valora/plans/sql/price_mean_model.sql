-- uses: price_points
-- Ridge on [sqrt(fvm), fvm], weights weight, unweighted scaling, alpha 1: (Sxx + diag(s^2)) beta = Sxy.
WITH d AS (SELECT role, sqrt(fvm) AS x1, CAST(fvm AS DOUBLE) AS x2, price AS y, weight AS w FROM price_points),
m AS (
  SELECT role, count(*) AS n, sum(w * x1) / sum(w) AS m1, sum(w * x2) / sum(w) AS m2, sum(w * y) / sum(w) AS my,
    CASE WHEN var_pop(x1) > 0 THEN var_pop(x1) ELSE 1 END AS v1, CASE WHEN var_pop(x2) > 0 THEN var_pop(x2) ELSE 1 END AS v2
  FROM d GROUP BY role
),
s AS (
  SELECT m.role, m.n, m.m1, m.m2, m.my,
    sum(w * (x1 - m1) * (x1 - m1)) + 1.0 * m.v1 AS a11, sum(w * (x1 - m1) * (x2 - m2)) AS a12,
    sum(w * (x2 - m2) * (x2 - m2)) + 1.0 * m.v2 AS a22,
    sum(w * (x1 - m1) * (y - my)) AS b1, sum(w * (x2 - m2) * (y - my)) AS b2
  FROM d JOIN m USING (role) GROUP BY m.role, m.n, m.m1, m.m2, m.my, m.v1, m.v2
),
sol AS (
  SELECT role, n, m1, m2, my, (b1 * a22 - a12 * b2) / (a11 * a22 - a12 * a12) AS c1, (a11 * b2 - a12 * b1) / (a11 * a22 - a12 * a12) AS c2
  FROM s
)
SELECT role, CAST(n AS BIGINT) AS n, my - c1 * m1 - c2 * m2 AS intercept, c1 AS coef_sqrt, c2 AS coef_lin FROM sol
