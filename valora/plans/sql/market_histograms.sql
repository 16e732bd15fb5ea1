-- uses: ingest_auctions, _roster
-- 30 equal-width bins of paid prices and of current index values, last bin closed, empty bins included.
WITH v AS (
  SELECT 'price' AS measure, CAST(price AS DOUBLE) AS x FROM ingest_auctions WHERE price IS NOT NULL
  UNION ALL
  SELECT 'fvm', CAST(fvm AS DOUBLE) FROM _roster WHERE fvm IS NOT NULL
),
st AS (SELECT measure, min(x) AS lo, max(x) AS hi, avg(x) AS mean FROM v GROUP BY measure),
b AS (
  SELECT v.measure, CASE WHEN st.hi = st.lo THEN 0 ELSE least(CAST(floor((x - st.lo) / ((st.hi - st.lo) / 30.0)) AS INTEGER), 29) END AS bin
  FROM v JOIN st USING (measure)
),
c AS (SELECT measure, bin, count(*) AS n FROM b GROUP BY 1, 2),
grid AS (SELECT st.*, CAST(r.range AS INTEGER) AS bin FROM st, range(0, 30) r)
SELECT g.measure, g.bin, g.lo + g.bin * (g.hi - g.lo) / 30.0 AS lower, g.lo + (g.bin + 1) * (g.hi - g.lo) / 30.0 AS upper,
  CAST(coalesce(c.n, 0) AS BIGINT) AS count, g.mean
FROM grid g LEFT JOIN c ON c.measure = g.measure AND c.bin = g.bin
