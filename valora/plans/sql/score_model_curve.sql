-- uses: fit_age_curves, fit_index_lines, training_pairs, tune_index_model, _major_of_group
-- Age curves on integer ages 18-40, and the selected config's index lines on 50 even points of each group's index range.
WITH sel AS (SELECT config FROM tune_index_model WHERE selected),
age AS (
  SELECT 'age' AS kind, c.grp, CAST(a.range - 18 AS INTEGER) AS point, CAST(a.range AS DOUBLE) AS x,
    c.c0 + c.c1 * a.range + c.c2 * a.range * a.range AS value
  FROM fit_age_curves c, range(18, 41) a
),
rng AS (SELECT grp, min(fvm) AS lo, max(fvm) AS hi FROM training_pairs GROUP BY grp),
idx AS (
  SELECT l.grp, l.slope, l.intercept, t.transform, r.lo, r.hi
  FROM fit_index_lines l JOIN sel ON sel.config = l.config JOIN rng r ON r.grp = l.grp
  JOIN _major_of_group g ON g.grp = l.grp JOIN tuning_candidates t ON t.config = l.config AND t.major = g.major
),
grid AS (
  SELECT i.*, CAST(k.range AS INTEGER) AS point,
    CASE WHEN i.hi = i.lo THEN CAST(i.lo AS DOUBLE) ELSE i.lo + (i.hi - i.lo) * k.range / 49.0 END AS x
  FROM idx i, range(0, 50) k
)
SELECT * FROM age
UNION ALL
SELECT 'index', grp, point, x, slope * CASE WHEN transform = 'sqrt' THEN sqrt(x) ELSE x END + intercept FROM grid
