-- uses: ingest_season_stats
SELECT season, CAST(row_number() OVER (ORDER BY season DESC) - 1 AS INTEGER) AS k
FROM (SELECT DISTINCT season FROM ingest_season_stats)
