-- uses: ingest_auctions
SELECT league, format_tag, source, list_sort(list_distinct(list(auction_season))) AS seasons,
  CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM ingest_auctions GROUP BY league, format_tag, source
