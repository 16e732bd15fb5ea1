-- uses: match_observed, band_median
WITH b AS (
  SELECT o.*, m.median_expmf AS m FROM match_observed o JOIN band_median m ON m.role = o.role AND m.band =
    CASE WHEN o.fvm > 0 AND o.fvm <= 50 THEN 'low' WHEN o.fvm > 50 AND o.fvm <= 100 THEN 'mid'
         WHEN o.fvm > 100 AND o.fvm <= 200 THEN 'high' WHEN o.fvm > 200 AND o.fvm <= 1000000 THEN 'top' END
  WHERE m.median_expmf IS NOT NULL
),
v AS (
  SELECT 'v0_none' AS variant, CAST(expprice AS DOUBLE) AS pred, obs_price FROM b
  UNION ALL SELECT 'v1_additive', expprice + 10 * 0.1 * (expmf - m), obs_price FROM b
  UNION ALL SELECT 'v2_multiplicative', expprice * (1 + 0.1 * (expmf / m - 1)), obs_price FROM b
  UNION ALL SELECT 'v3_capped_additive', expprice + CASE WHEN expmf IS NOT NULL THEN least(greatest(10 * 0.1 * (expmf - m), -5), 5) END, obs_price FROM b
)
SELECT variant, CAST(count(*) AS BIGINT) AS n, round(avg(abs(pred - obs_price)), 2) AS mae, round(sqrt(avg((pred - obs_price) * (pred - obs_price))), 2) AS rmse
FROM v GROUP BY variant
