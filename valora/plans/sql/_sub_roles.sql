-- uses: _roster
-- Primary sub-role of each roster id (first ';' token, trimmed), kept when known.
SELECT id, sub FROM (
  SELECT id, regexp_replace(split_part(role_m, ';', 1), '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g') AS sub FROM _roster
) WHERE sub IN ('Por','Dc','B','Dd','Ds','E','M','C','W','T','Pc','A')
