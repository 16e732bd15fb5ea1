-- uses: price_points, price_mean_model, price_std_model
-- Mean and spread band of each role with both models on 100 even index points (one if min = max).
WITH r AS (SELECT role, min(fvm) AS lo, max(fvm) AS hi FROM price_points GROUP BY role),
g AS (
  SELECT r.role, CAST(k.range AS INTEGER) AS point,
    CASE WHEN r.hi = r.lo THEN CAST(r.lo AS DOUBLE) ELSE r.lo + (r.hi - r.lo) * k.range / 99.0 END AS fvm
  FROM r, range(0, 100) k WHERE r.hi > r.lo OR k.range = 0
),
v AS (
  SELECT g.role, g.point, g.fvm, m.intercept + m.coef_sqrt * sqrt(g.fvm) + m.coef_lin * g.fvm AS mean,
    least(greatest(s.intercept + s.slope * g.fvm, 1), 150) AS std
  FROM g JOIN price_mean_model m USING (role) JOIN price_std_model s USING (role)
)
SELECT role, point, fvm, mean, std, mean - std AS lower, mean + std AS upper FROM v
