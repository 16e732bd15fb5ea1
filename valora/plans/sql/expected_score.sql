-- uses: _score_inputs, tune_index_model
-- Production blend of the index prediction with newest-season history and the age curve.
WITH s AS (
  SELECT *,
    CASE WHEN slope IS NOT NULL AND fvm IS NOT NULL
         THEN scale * (slope * CASE WHEN transform = 'sqrt' THEN sqrt(fvm) ELSE CAST(fvm AS DOUBLE) END + intercept)
         ELSE 5.0 END AS idx,
    c0 + c1 * age + c2 * age * age AS p_now, c0 + c1 * (age - 1) + c2 * (age - 1) * (age - 1) AS p_prev
  FROM _score_inputs WHERE config = (SELECT config FROM tune_index_model WHERE selected)
),
h AS (
  SELECT *, CASE WHEN c0 IS NOT NULL AND mf_last IS NOT NULL AND mf_last <> 0 AND pg_last >= 16 THEN mf_last + age_mod * (p_now - p_prev)
                 WHEN c0 IS NOT NULL THEN p_now ELSE idx END AS hist
  FROM s
)
SELECT id, grp, CASE WHEN age IS NOT NULL AND grp IS NOT NULL THEN round_even(w_fvm * idx + (1 - w_fvm) * hist, 2) END AS expmf
FROM h
