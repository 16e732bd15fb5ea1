-- Long per-(id, season) statistics: NaN read as null, lowest row_no per (id, season).
WITH rows AS (
  SELECT DISTINCT ON (source_file, row_no) source_file, row_no, id, pv, mv, fm,
    CAST(regexp_extract(source_file, 'season_stats_(\d{4})_\d{2}\.xlsx$', 1) AS INTEGER) AS season
  FROM season_stats_rows
  WHERE regexp_matches(regexp_extract(source_file, '[^/]+$', 0), '^season_stats_(\d{4})_\d{2}\.xlsx$')
)
SELECT DISTINCT ON (id, season)
  CAST(id AS BIGINT) AS id, season, CAST(pv AS INTEGER) AS pg,
  CASE WHEN NOT isnan(mv) THEN mv END AS mv,
  CASE WHEN NOT isnan(fm) THEN fm END AS mf
FROM rows
ORDER BY id, season, row_no
