-- uses: _score_inputs, tune_index_model
WITH s AS (
  SELECT *,
    CASE WHEN slope IS NOT NULL AND fvm IS NOT NULL
         THEN scale * (slope * CASE WHEN transform = 'sqrt' THEN sqrt(fvm) ELSE CAST(fvm AS DOUBLE) END + intercept)
         ELSE 5.0 END AS idx,
    CASE WHEN c0 IS NOT NULL THEN (c0 + c1 * age + c2 * age * age) - (c0 + c1 * (age - 1) + c2 * (age - 1) * (age - 1)) ELSE 0.0 END AS step
  FROM _score_inputs WHERE config = (SELECT config FROM tune_index_model WHERE selected)
)
SELECT id, CASE WHEN age IS NOT NULL AND grp IS NOT NULL THEN round_even(idx + 0.2 * step, 2) END AS expmf FROM s
