-- uses: std_bins, price_std_model
SELECT b.role, CAST(count(*) AS BIGINT) AS n, avg(abs(m.intercept + m.slope * b.center - b.std)) AS mae
FROM std_bins b JOIN price_std_model m USING (role) GROUP BY b.role
