-- uses: _price_points_all
SELECT * FROM _price_points_all
WHERE fvm >= CASE role WHEN 'D' THEN 10 ELSE 1 END
