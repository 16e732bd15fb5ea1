-- uses: _roster
SELECT r.id, r.squad, CAST(coalesce(c.value, 1) AS INTEGER) AS squad_value
FROM _roster r LEFT JOIN club_strength c
  ON c.name = upper(regexp_replace(r.squad, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g'))
