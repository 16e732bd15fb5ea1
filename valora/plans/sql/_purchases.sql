-- uses: _auction_data_rows
-- Kept purchases with their file position and name key.
SELECT role, name, team, price, source_file, row_no, source, league, auction_season, format_tag,
  lower(regexp_replace(name, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g')) AS name_key
FROM _auction_data_rows WHERE reason IS NULL
