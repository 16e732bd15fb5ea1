-- uses: ingest_auctions
SELECT auction_season, source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT team) AS BIGINT) AS teams,
  CAST(count(DISTINCT name) AS BIGINT) AS players, min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM ingest_auctions GROUP BY auction_season, source_file
