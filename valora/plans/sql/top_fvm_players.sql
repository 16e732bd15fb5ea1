-- uses: price_players
SELECT CAST(row_number() OVER (ORDER BY fvm DESC, id ASC) AS INTEGER) AS rank, id, name, role, fvm, expmf, expprice, expstd
FROM price_players WHERE fvm IS NOT NULL ORDER BY fvm DESC, id ASC LIMIT 10
