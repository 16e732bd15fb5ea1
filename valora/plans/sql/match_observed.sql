-- uses: price_players, mean_prices
SELECT p.id, p.role, p.fvm, p.expmf, p.expprice, m.price AS obs_price
FROM price_players p JOIN mean_prices m
  ON m.role = p.role AND m.name_key = lower(regexp_replace(p.name, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g'))
WHERE m.auction_season = (SELECT max(auction_season) FROM mean_prices)
