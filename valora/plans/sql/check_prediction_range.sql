-- uses: price_points, price_mean_model, price_std_model
WITH p AS (
  SELECT p.role, m.intercept + m.coef_sqrt * sqrt(p.fvm) + m.coef_lin * p.fvm AS mean,
    least(greatest(s.intercept + s.slope * p.fvm, 1), 150) AS std
  FROM price_points p JOIN price_mean_model m USING (role) JOIN price_std_model s USING (role)
)
SELECT role, min(mean) AS mean_min, max(mean) AS mean_max, min(std) AS std_min, max(std) AS std_max FROM p GROUP BY role
