-- uses: mean_prices
WITH b AS (SELECT min(auction_season) AS old, max(auction_season) AS new FROM mean_prices)
SELECT o.role, o.name_key, o.price AS old_price, n.price AS new_price
FROM mean_prices o JOIN mean_prices n ON o.role = n.role AND o.name_key = n.name_key, b
WHERE o.auction_season = b.old AND n.auction_season = b.new AND b.old < b.new
