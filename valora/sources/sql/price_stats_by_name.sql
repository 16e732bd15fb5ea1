-- uses: _name_price_stats, _roster
SELECT * FROM _name_price_stats
UNION ALL
SELECT DISTINCT name, 1.0, 1.0, CAST(0 AS BIGINT) FROM _roster
WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM _name_price_stats)
