-- uses: _score_inputs
-- The blend for every config; history needs the group's age-curve games threshold.
WITH thr AS (
  SELECT * FROM (VALUES ('Por', 8), ('Dc', 25), ('B', 22), ('Dd', 29), ('Ds', 29), ('E', 27), ('M', 26),
                        ('C', 28), ('W', 24), ('T', 19), ('Pc', 27), ('A', 29)) t(grp, min_games)
),
s AS (
  SELECT i.*, thr.min_games,
    CASE WHEN slope IS NOT NULL AND fvm IS NOT NULL
         THEN scale * (slope * CASE WHEN transform = 'sqrt' THEN sqrt(fvm) ELSE CAST(fvm AS DOUBLE) END + intercept)
         ELSE 5.0 END AS idx,
    c0 + c1 * age + c2 * age * age AS p_now, c0 + c1 * (age - 1) + c2 * (age - 1) * (age - 1) AS p_prev
  FROM _score_inputs i LEFT JOIN thr ON thr.grp = i.grp
),
h AS (
  SELECT *, CASE WHEN c0 IS NOT NULL AND mf_last IS NOT NULL AND mf_last <> 0 AND pg_last >= min_games THEN mf_last + age_mod * (p_now - p_prev)
                 WHEN c0 IS NOT NULL THEN p_now ELSE idx END AS hist
  FROM s
)
SELECT config, id,
  CASE WHEN age IS NOT NULL AND grp IS NOT NULL THEN idx END AS index_pred,
  CASE WHEN age IS NOT NULL AND grp IS NOT NULL THEN hist END AS history,
  CASE WHEN age IS NOT NULL AND grp IS NOT NULL THEN round_even(w_fvm * idx + (1 - w_fvm) * hist, 2) END AS expmf
FROM h
