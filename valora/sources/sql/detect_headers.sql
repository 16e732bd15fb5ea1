-- uses: _auction_rows_latest
-- Header row, trimmed column names and data-row count of every raw price-list and auction file.
WITH pl AS (
  SELECT DISTINCT ON (source_file, row_no) source_file, row_no, cells, 'price_list' AS kind FROM price_list_rows
),
au AS (SELECT source_file, row_no, cells, 'auction' AS kind FROM _auction_rows_latest),
r AS (
  SELECT *, list_transform(cells, lambda c: regexp_replace(c, '^[\s\pZ\x0b\x{85}]+|[\s\pZ\x0b\x{85}]+$', '', 'g')) AS t
  FROM (SELECT * FROM pl UNION ALL SELECT * FROM au)
),
hit AS (
  SELECT *, len(list_distinct(list_filter(t, lambda c:
    CASE WHEN kind = 'price_list' THEN c IN ('Id','R','RM','Nome','Squadra','Qt.A','FVM')
         ELSE c IN ('Ruolo','Calciatore','Squadra','Costo','Role','Player','Team','Cost') END))) AS n_hits
  FROM r
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY row_no) AS pos, count(*) OVER (PARTITION BY source_file) AS n_rows FROM hit),
cand AS (SELECT source_file, min(pos) AS pos FROM ranked WHERE n_hits >= 3 GROUP BY 1)
SELECT f.source_file,
  CASE WHEN c.pos <= 3 THEN h.row_no END AS header_row,
  CASE WHEN c.pos <= 3 THEN h.t END AS columns,
  CASE WHEN c.pos <= 3 THEN CAST(h.n_rows - c.pos AS BIGINT) END AS data_rows
FROM (SELECT DISTINCT source_file FROM r) f
LEFT JOIN cand c USING (source_file)
LEFT JOIN ranked h ON h.source_file = c.source_file AND h.pos = c.pos
