-- uses: build_panel, _sub_roles, prepare_players, season_rank
-- Past-age observations with season-decay weights per sub-role group.
WITH g AS (
  SELECT id, sub AS grp FROM _sub_roles
  UNION ALL SELECT id, 'Dd' FROM _sub_roles WHERE sub = 'Ds'
),
thr AS (
  SELECT * FROM (VALUES ('Por', 8), ('Dc', 25), ('B', 22), ('Dd', 29), ('Ds', 29), ('E', 27), ('M', 26),
                        ('C', 28), ('W', 24), ('T', 19), ('Pc', 27), ('A', 29)) t(grp, min_games)
)
SELECT g.grp, p.id, p.season, CAST(pl.age - 1 - k.k AS INTEGER) AS past_age, p.mf, exp(-0.3 * k.k) AS weight
FROM build_panel p JOIN g ON g.id = p.id JOIN thr ON thr.grp = g.grp
JOIN prepare_players pl ON pl.id = p.id JOIN season_rank k ON k.season = p.season
WHERE p.pg >= thr.min_games AND p.mf IS NOT NULL AND pl.age IS NOT NULL AND pl.age - 1 - k.k <= 34
