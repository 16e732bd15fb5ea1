-- uses: rate_players
WITH k AS (
  SELECT regexp_replace(name, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g') AS key, min(struct_pack(id := id, role := role, expmf := expmf)) AS m
  FROM rate_players GROUP BY 1
)
SELECT t.name, t.target, k.m.id AS id, k.m.role AS role, k.m.expmf AS expmf
FROM score_targets t LEFT JOIN k ON k.key = regexp_replace(t.name, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g')
