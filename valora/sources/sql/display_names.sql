-- uses: _purchases
SELECT role, name_key, min(struct_pack(f := source_file, r := row_no, n := name)).n AS name,
  CAST(count(DISTINCT name) AS BIGINT) AS spellings
FROM _purchases GROUP BY role, name_key
