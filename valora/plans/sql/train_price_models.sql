-- uses: price_mean_model, price_std_model
SELECT role, 'mean' AS kind, n, intercept, [coef_sqrt, coef_lin] AS coefs FROM price_mean_model
UNION ALL
SELECT role, 'std', n_bins, intercept, [slope] FROM price_std_model
