-- uses: _auction_rows_latest
-- Data rows of every auction file after its header, cleaned, with the reason a row is dropped.
WITH files AS (
  SELECT source_file,
    regexp_extract(source_file, '[^/]+$', 0) AS base,
    regexp_extract(regexp_extract(source_file, '[^/]+$', 0), '^Rose_(.+)\.xlsx$', 1) AS rose,
    regexp_extract(regexp_extract(source_file, '[^/]+$', 0), '^auction_(.+)_(\d{3,4})_(\d{1,2})\.csv$', 1) AS csv_league,
    regexp_extract(regexp_extract(source_file, '[^/]+$', 0), '^auction_(.+)_(\d{3,4})_(\d{1,2})\.csv$', 2) AS credits,
    regexp_extract(regexp_extract(source_file, '[^/]+$', 0), '^auction_(.+)_(\d{3,4})_(\d{1,2})\.csv$', 3) AS players,
    CAST(regexp_extract(source_file, '(?:^|/)(\d{2})-\d{2}/[^/]+$', 1) AS INTEGER) AS yy
  FROM (SELECT DISTINCT source_file FROM _auction_rows_latest)
),
lineage AS (
  SELECT source_file,
    CASE WHEN rose <> '' THEN 'rose' WHEN csv_league <> '' THEN 'website' END AS source,
    CASE WHEN rose <> '' THEN rose ELSE csv_league END AS league,
    CAST(2000 + yy - 1 AS INTEGER) AS auction_season,
    CASE WHEN rose <> '' THEN '800_8' ELSE credits || '_' || players END AS format_tag
  FROM files
),
trimmed AS (
  SELECT *, list_transform(cells, lambda c: regexp_replace(c, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g')) AS tcells
  FROM _auction_rows_latest
),
cand AS (
  SELECT source_file, min(row_no) AS cand_row
  FROM trimmed
  WHERE len(list_distinct(list_filter(tcells, lambda c: c IN ('Ruolo','Calciatore','Squadra','Costo','Role','Player','Team','Cost')))) >= 3
  GROUP BY 1
),
hdr AS (
  SELECT c.source_file, c.cand_row AS header_row,
    greatest(coalesce(list_position(t.tcells, 'Ruolo'), 0), coalesce(list_position(t.tcells, 'Role'), 0)) AS i_role,
    greatest(coalesce(list_position(t.tcells, 'Calciatore'), 0), coalesce(list_position(t.tcells, 'Player'), 0)) AS i_name,
    greatest(coalesce(list_position(t.tcells, 'Squadra'), 0), coalesce(list_position(t.tcells, 'Team'), 0)) AS i_team,
    greatest(coalesce(list_position(t.tcells, 'Costo'), 0), coalesce(list_position(t.tcells, 'Cost'), 0)) AS i_price
  FROM cand c JOIN trimmed t ON t.source_file = c.source_file AND t.row_no = c.cand_row
  WHERE (SELECT count(*) FROM trimmed x WHERE x.source_file = c.source_file AND x.row_no < c.cand_row) < 3
),
cleaned AS (
  SELECT t.source_file, t.row_no, t.cells, l.source, l.league, l.auction_season, l.format_tag,
    t.tcells[h.i_role] AS role,
    replace(t.tcells[h.i_name], '*', '') AS name,
    t.tcells[h.i_team] AS team,
    TRY_CAST(trunc(TRY_CAST(t.tcells[h.i_price] AS DOUBLE)) AS INTEGER) AS price
  FROM trimmed t JOIN hdr h ON t.source_file = h.source_file AND t.row_no > h.header_row
  JOIN lineage l ON l.source_file = t.source_file
)
SELECT source_file, row_no, cells, source, league, auction_season, format_tag,
  CASE WHEN role IN ('P','D','C','A') THEN role END AS role, name, team, price,
  CASE WHEN name IS NULL OR name = '' THEN 'null_name'
       WHEN role IS NULL OR role NOT IN ('P','D','C','A') THEN 'bad_role'
       WHEN price IS NULL THEN 'bad_price' END AS reason
FROM cleaned
