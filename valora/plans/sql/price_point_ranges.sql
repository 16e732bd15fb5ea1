-- uses: _price_points_all, price_points
WITH s AS (
  SELECT 'before_floor' AS stage, * FROM _price_points_all
  UNION ALL SELECT 'after_floor', * FROM price_points
)
SELECT stage, role, CAST(count(*) AS BIGINT) AS n, min(fvm) AS fvm_min, max(fvm) AS fvm_max, avg(fvm) AS fvm_mean,
  min(price) AS price_min, max(price) AS price_max, avg(price) AS price_mean
FROM s GROUP BY stage, role
