-- uses: _line_inputs, available_seasons
-- Lines per (scope, config, grp): scope 'all' fits every season, 'train' leaves the held-out season out.
WITH h AS (SELECT max(season) FILTER (WHERE held_out) AS s FROM available_seasons),
d AS (
  SELECT 'all' AS scope, * FROM _line_inputs
  UNION ALL SELECT 'train', * FROM _line_inputs WHERE season IS DISTINCT FROM (SELECT s FROM h)
),
lin_m AS (
  SELECT scope, config, grp, count(*) AS n, sum(w * x) / sum(w) AS mx, sum(w * y) / sum(w) AS my, max(x) = min(x) AS flat
  FROM d WHERE method = 'linear' GROUP BY 1, 2, 3
),
lin AS (
  SELECT m.scope, m.config, m.grp, m.n,
    CASE WHEN m.flat THEN 0.0 ELSE sum(d.w * (d.x - m.mx) * (d.y - m.my)) / sum(d.w * (d.x - m.mx) * (d.x - m.mx)) END AS slope,
    m.mx, m.my
  FROM lin_m m JOIN d ON d.scope = m.scope AND d.config = m.config AND d.grp = m.grp AND d.method = 'linear'
  GROUP BY m.scope, m.config, m.grp, m.n, m.flat, m.mx, m.my
),
ts_d AS (SELECT *, row_number() OVER (PARTITION BY scope, config, grp ORDER BY x, y) AS i FROM d WHERE method = 'theilsen'),
ts_slope AS (
  SELECT a.scope, a.config, a.grp, median((b.y - a.y) / (b.x - a.x)) AS slope
  FROM ts_d a JOIN ts_d b ON a.scope = b.scope AND a.config = b.config AND a.grp = b.grp AND a.i < b.i AND a.x <> b.x
  GROUP BY 1, 2, 3
),
ts AS (
  SELECT d.scope, d.config, d.grp, count(*) AS n, coalesce(s.slope, 0.0) AS slope,
    CASE WHEN s.slope IS NULL THEN avg(d.y) ELSE median(d.y - s.slope * d.x) END AS icpt
  FROM ts_d d LEFT JOIN ts_slope s ON s.scope = d.scope AND s.config = d.config AND s.grp = d.grp
  GROUP BY d.scope, d.config, d.grp, s.slope
)
SELECT scope, config, grp, CAST(n AS BIGINT) AS n, slope, my - slope * mx AS intercept FROM lin WHERE n >= 10
UNION ALL
SELECT scope, config, grp, CAST(n AS BIGINT), slope, icpt FROM ts WHERE n >= 10
