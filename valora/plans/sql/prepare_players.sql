-- uses: _roster, backfill_births
-- Roster with age at the 2025 season start (born after 31 August counts one year less) and empty hand-entry columns.
SELECT r.id, r.role, r.role_m, r.name, r.squad, r.price, r.fvm,
  CAST(2025 - year(b.dob) - CASE WHEN month(b.dob) > 8 THEN 1 ELSE 0 END AS INTEGER) AS age,
  CAST(NULL AS VARCHAR) AS mate, CAST(NULL AS DOUBLE) AS regularness
FROM _roster r LEFT JOIN backfill_births b ON b.id = r.id
