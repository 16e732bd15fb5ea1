-- uses: ingest_auctions
SELECT "column", value, CAST(count(*) AS BIGINT) AS count FROM (
  SELECT 'role' AS "column", role AS value FROM ingest_auctions
  UNION ALL SELECT 'source', source FROM ingest_auctions
  UNION ALL SELECT 'format_tag', format_tag FROM ingest_auctions
  UNION ALL SELECT 'league', league FROM ingest_auctions
) GROUP BY 1, 2
