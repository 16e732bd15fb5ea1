-- uses: ingest_auctions
-- Distance of each open_arena purchase from the name's mean +- std band in the other leagues.
WITH s AS (
  SELECT name, avg(price) AS mean, CASE WHEN count(*) = 1 THEN 1.0 ELSE stddev_samp(price) END AS std
  FROM ingest_auctions WHERE league <> 'open_arena' GROUP BY name
)
SELECT a.source_file, a.name, a.price,
  CASE WHEN a.price > s.mean + s.std THEN s.mean + s.std - a.price
       WHEN a.price < s.mean - s.std THEN s.mean - s.std - a.price ELSE 0.0 END AS deviation
FROM ingest_auctions a JOIN s ON s.name = a.name WHERE a.league = 'open_arena'
