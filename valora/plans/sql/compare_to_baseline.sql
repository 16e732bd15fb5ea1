-- uses: price_points, price_mean_model
-- In-sample MAE of the ridge model against a weighted least-squares line of price on fvm.
WITH l AS (
  SELECT role, sum(weight * fvm) / sum(weight) AS mx, sum(weight * price) / sum(weight) AS my FROM price_points GROUP BY role
),
line AS (
  SELECT l.role, l.mx, l.my,
    CASE WHEN max(p.fvm) = min(p.fvm) THEN 0 ELSE sum(p.weight * (p.fvm - l.mx) * (p.price - l.my)) / sum(p.weight * (p.fvm - l.mx) * (p.fvm - l.mx)) END AS slope
  FROM price_points p JOIN l USING (role) GROUP BY l.role, l.mx, l.my
)
SELECT p.role, CAST(count(*) AS BIGINT) AS n,
  avg(abs(m.intercept + m.coef_sqrt * sqrt(p.fvm) + m.coef_lin * p.fvm - p.price)) AS mae_model,
  avg(abs(line.my + line.slope * (p.fvm - line.mx) - p.price)) AS mae_line,
  avg(abs(m.intercept + m.coef_sqrt * sqrt(p.fvm) + m.coef_lin * p.fvm - p.price)) < avg(abs(line.my + line.slope * (p.fvm - line.mx) - p.price)) AS improved
FROM price_points p JOIN price_mean_model m USING (role) JOIN line USING (role)
GROUP BY p.role
