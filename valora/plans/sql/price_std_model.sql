-- uses: std_bins
-- Ridge line of bin spread on bin centre, weights count, unweighted scaling, alpha 1.
WITH d AS (SELECT role, center AS x, std AS y, CAST(count AS DOUBLE) AS w FROM std_bins WHERE used),
m AS (
  SELECT role, count(*) AS n, sum(w * x) / sum(w) AS mx, sum(w * y) / sum(w) AS my,
    CASE WHEN var_pop(x) > 0 THEN var_pop(x) ELSE 1 END AS v
  FROM d GROUP BY role
),
s AS (
  SELECT m.role, m.n, m.mx, m.my, sum(w * (x - mx) * (y - my)) / (sum(w * (x - mx) * (x - mx)) + m.v) AS slope
  FROM d JOIN m USING (role) GROUP BY m.role, m.n, m.mx, m.my, m.v
)
SELECT role, CAST(n AS BIGINT) AS n_bins, my - slope * mx AS intercept, slope FROM s
