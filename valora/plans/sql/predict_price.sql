-- uses: prepare_players, price_mean_model, price_std_model
-- Integer price and spread: half-even rounding, price at least 1, spread clipped to [1, 150].
SELECT p.id,
  CASE WHEN p.fvm IS NOT NULL AND m.role IS NOT NULL THEN
    CAST(greatest(round_even(m.intercept + m.coef_sqrt * sqrt(p.fvm) + m.coef_lin * p.fvm, 0), 1) AS INTEGER) END AS expprice,
  CASE WHEN p.fvm IS NOT NULL AND s.role IS NOT NULL THEN
    CAST(greatest(round_even(least(greatest(s.intercept + s.slope * p.fvm, 1), 150), 0), 1) AS INTEGER) END AS expstd
FROM prepare_players p
LEFT JOIN price_mean_model m ON m.role = p.role
LEFT JOIN price_std_model s ON s.role = p.role
