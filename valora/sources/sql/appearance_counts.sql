-- uses: ingest_auctions
WITH k AS (
  SELECT auction_season, role, lower(regexp_replace(name, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g')) AS name_key, count(*) AS times
  FROM ingest_auctions GROUP BY 1, 2, 3
)
SELECT auction_season, CAST(times AS BIGINT) AS times, CAST(count(*) AS BIGINT) AS players FROM k GROUP BY 1, 2
