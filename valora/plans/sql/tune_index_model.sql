-- uses: validate_holdout
-- Configs ranked by pooled hold-out MAE (then larger n, then name); the forced config is selected when present.
WITH c AS (SELECT DISTINCT config FROM tuning_candidates),
t AS (
  SELECT c.config, v.n, v.mae, v.rmse,
    row_number() OVER (ORDER BY round(v.mae, 10) ASC NULLS LAST, v.n DESC NULLS LAST, c.config ASC) = 1 AS auto_best
  FROM c LEFT JOIN (SELECT * FROM validate_holdout WHERE grp IS NULL) v USING (config)
)
SELECT config, n, mae, rmse, auto_best,
  CASE WHEN EXISTS (SELECT 1 FROM c WHERE config = 'sqrt_pd_linear_ac') THEN config = 'sqrt_pd_linear_ac' ELSE auto_best END AS selected
FROM t
