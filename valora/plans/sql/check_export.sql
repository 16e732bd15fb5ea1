-- uses: price_players
SELECT c AS "check", CAST(f AS BIGINT) AS failures, f = 0 AS passed FROM (
  SELECT 'columns' AS c, 0 AS f
  UNION ALL SELECT 'unique_id', (SELECT count(*) - count(DISTINCT id) FROM price_players)
  UNION ALL SELECT 'positive_price', (SELECT count(*) FILTER (WHERE NOT coalesce(expprice > 0, false)) FROM price_players)
  UNION ALL SELECT 'positive_std', (SELECT count(*) FILTER (WHERE NOT coalesce(expstd > 0, false)) FROM price_players)
  UNION ALL SELECT 'rating_range', (SELECT count(*) FILTER (WHERE NOT coalesce(myrating BETWEEN 1 AND 5, false)) FROM price_players)
)
