-- uses: price_points
WITH s AS (
  SELECT role, avg(sqrt(fvm)) AS ms, stddev_pop(sqrt(fvm)) AS ss, avg(fvm) AS ml, stddev_pop(fvm) AS sl FROM price_points GROUP BY role
)
SELECT p.role, p.name_key, p.auction_season, p.fvm,
  (sqrt(p.fvm) - s.ms) / CASE WHEN s.ss > 0 THEN s.ss ELSE 1 END AS z_sqrt,
  (p.fvm - s.ml) / CASE WHEN s.sl > 0 THEN s.sl ELSE 1 END AS z_lin
FROM price_points p JOIN s USING (role)
