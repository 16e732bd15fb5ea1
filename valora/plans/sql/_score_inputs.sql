-- uses: prepare_players, build_panel, fit_index_lines, fit_age_curves, _major_of_group
-- Per player and candidate config: scoring group, blend parameters, line, curve and newest-season history.
WITH g AS (
  SELECT p.id, p.role, p.fvm, p.age,
    CASE WHEN sub = 'Ds' THEN 'Dd' WHEN sub IN ('Por','Dc','B','Dd','E','M','C','W','T','Pc','A') THEN sub END AS grp
  FROM (SELECT *, regexp_replace(split_part(role_m, ';', 1), '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g') AS sub FROM prepare_players) p
),
last AS (SELECT id, mf AS mf_last, pg AS pg_last FROM build_panel WHERE season = (SELECT max(season) FROM build_panel))
SELECT c.config, g.id, g.role, g.fvm, g.age, g.grp, c.transform, c.w_fvm, c.age_mod, c.scale,
  l.slope, l.intercept, a.c0, a.c1, a.c2, last.mf_last, last.pg_last
FROM g LEFT JOIN _major_of_group m ON m.grp = g.grp
JOIN tuning_candidates c ON c.major = m.major OR (m.major IS NULL AND c.major = 'C')
LEFT JOIN fit_index_lines l ON l.config = c.config AND l.grp = g.grp
LEFT JOIN fit_age_curves a ON a.grp = g.grp
LEFT JOIN last ON last.id = g.id
