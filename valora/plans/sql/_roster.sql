-- uses: ingest_price_lists
-- The current season's price list, one row per id.
SELECT id, role, role_m, name, name_key, squad, price, fvm FROM ingest_price_lists WHERE season = 2025
