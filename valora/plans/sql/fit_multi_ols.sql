-- uses: _legacy_long
-- Least squares of each target on squad, myrating and fvm per role (3x3 normal equations by Cramer's rule).
WITH m AS (
  SELECT role, target, count(*) AS n, avg(squad) AS m1, avg(myrating) AS m2, avg(fvm) AS m3, avg(y) AS my
  FROM _legacy_long GROUP BY 1, 2
),
s AS (
  SELECT l.role, l.target,
    sum((squad - m1) * (squad - m1)) AS a11, sum((squad - m1) * (myrating - m2)) AS a12, sum((squad - m1) * (fvm - m3)) AS a13,
    sum((myrating - m2) * (myrating - m2)) AS a22, sum((myrating - m2) * (fvm - m3)) AS a23, sum((fvm - m3) * (fvm - m3)) AS a33,
    sum((squad - m1) * (y - my)) AS b1, sum((myrating - m2) * (y - my)) AS b2, sum((fvm - m3) * (y - my)) AS b3
  FROM _legacy_long l JOIN m USING (role, target) GROUP BY 1, 2
),
d AS (
  SELECT *,
    a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13) + a13 * (a12 * a23 - a22 * a13) AS det,
    b1 * (a22 * a33 - a23 * a23) - a12 * (b2 * a33 - a23 * b3) + a13 * (b2 * a23 - a22 * b3) AS d1,
    a11 * (b2 * a33 - a23 * b3) - b1 * (a12 * a33 - a23 * a13) + a13 * (a12 * b3 - b2 * a13) AS d2,
    a11 * (a22 * b3 - b2 * a23) - a12 * (a12 * b3 - b2 * a13) + b1 * (a12 * a23 - a22 * a13) AS d3
  FROM s
)
SELECT d.role, d.target, CAST(m.n AS BIGINT) AS n,
  m.my - (d1 / det) * m.m1 - (d2 / det) * m.m2 - (d3 / det) * m.m3 AS intercept,
  [d1 / det, d2 / det, d3 / det] AS coefs
FROM d JOIN m USING (role, target)
WHERE abs(det) > 1e-9 * greatest(a11, a22, a33) * greatest(a11, a22, a33) * greatest(a11, a22, a33)
