-- uses: _purchases
SELECT auction_season, role, name_key, avg(price) AS price, CAST(count(*) AS BIGINT) AS records
FROM _purchases GROUP BY auction_season, role, name_key
