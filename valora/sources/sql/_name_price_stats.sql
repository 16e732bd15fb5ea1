-- uses: ingest_auctions
SELECT name, avg(price) AS mean, CASE WHEN count(*) = 1 THEN 1.0 ELSE stddev_samp(price) END AS std,
  CAST(count(*) AS BIGINT) AS count
FROM ingest_auctions GROUP BY name
