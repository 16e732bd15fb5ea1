-- uses: _purchases
SELECT name, list(price ORDER BY source_file, row_no) AS prices FROM _purchases WHERE price IS NOT NULL GROUP BY name
