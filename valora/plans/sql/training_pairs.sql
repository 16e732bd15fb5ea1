-- uses: build_panel, _sub_roles
-- Same-season (fvm, mf, pg) pairs per sub-role group; Ds rows also count for Dd.
WITH g AS (
  SELECT id, sub AS grp FROM _sub_roles
  UNION ALL SELECT id, 'Dd' FROM _sub_roles WHERE sub = 'Ds'
)
SELECT g.grp, p.id, p.season, p.fvm, p.mf, p.pg
FROM build_panel p JOIN g ON g.id = p.id
WHERE p.pg >= 24 AND p.fvm > 0 AND p.mf > 0
