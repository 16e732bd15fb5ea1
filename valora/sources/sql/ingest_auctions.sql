-- uses: _auction_data_rows
-- The 9-column purchase record of all auction exports.
SELECT role, name, team, price, source_file, source, league, auction_season, format_tag
FROM _auction_data_rows
WHERE reason IS NULL
