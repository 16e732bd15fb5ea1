-- uses: price_players, club_strength_lookup
-- Legacy regression rows: five features with nulls read as 0, one row per target; attackers need fvm >= 20.
WITH r AS (
  SELECT p.id, p.role, coalesce(CAST(c.squad_value AS DOUBLE), 0) AS squad, coalesce(CAST(p.price AS DOUBLE), 0) AS price,
    coalesce(p.myrating, 0) AS myrating, coalesce(p.regularness, 0) AS regularness, coalesce(CAST(p.fvm AS DOUBLE), 0) AS fvm,
    p.expprice, p.expstd
  FROM price_players p LEFT JOIN club_strength_lookup c USING (id)
  WHERE p.role <> 'A' OR p.fvm >= 20
)
SELECT id, role, squad, price, myrating, regularness, fvm, 'expprice' AS target, CAST(expprice AS DOUBLE) AS y FROM r WHERE expprice IS NOT NULL
UNION ALL
SELECT id, role, squad, price, myrating, regularness, fvm, 'expstd', CAST(expstd AS DOUBLE) FROM r WHERE expstd IS NOT NULL
