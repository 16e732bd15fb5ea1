-- uses: ingest_auctions
SELECT c AS "check", CAST(f AS BIGINT) AS failures, f = 0 AS passed FROM (
  SELECT 'valid_roles' AS c, count(*) FILTER (WHERE NOT coalesce(role IN ('P','D','C','A'), false)) AS f FROM ingest_auctions
  UNION ALL SELECT 'integer_price', count(*) FILTER (WHERE NOT coalesce(price >= 0, false)) FROM ingest_auctions
  UNION ALL SELECT 'named', count(*) FILTER (WHERE NOT coalesce(regexp_replace(name, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g') <> '', false)) FROM ingest_auctions
)
