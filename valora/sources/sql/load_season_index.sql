-- uses: ingest_price_lists
-- Season-by-name market index: one row per (season, role, name_key, fvm) with the ids behind it.
SELECT season, role, name_key, fvm, CAST(count(DISTINCT id) AS BIGINT) AS players
FROM ingest_price_lists
WHERE role IS NOT NULL AND fvm IS NOT NULL
GROUP BY season, role, name_key, fvm
