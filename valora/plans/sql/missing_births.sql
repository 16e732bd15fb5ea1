-- uses: _roster
-- Roster ids without any ISO-valid birth date, whatever its source.
SELECT id, name FROM _roster r
WHERE NOT EXISTS (
  SELECT 1 FROM birth_dates b
  WHERE b.id = r.id AND regexp_matches(b.dob, '^\d{4}-\d{2}-\d{2}$') AND try_strptime(b.dob, '%Y-%m-%d') IS NOT NULL
)
