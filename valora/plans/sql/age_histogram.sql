-- uses: prepare_players
-- 20 equal-width bins of current ages, last bin closed, empty bins included.
WITH v AS (SELECT CAST(age AS DOUBLE) AS x FROM prepare_players WHERE age IS NOT NULL),
st AS (SELECT min(x) AS lo, max(x) AS hi, avg(x) AS mean FROM v),
b AS (
  SELECT CASE WHEN st.hi = st.lo THEN 0 ELSE least(CAST(floor((x - st.lo) / ((st.hi - st.lo) / 20.0)) AS INTEGER), 19) END AS bin
  FROM v, st
),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(0, 20))
SELECT g.bin, st.lo + g.bin * (st.hi - st.lo) / 20.0 AS lower, st.lo + (g.bin + 1) * (st.hi - st.lo) / 20.0 AS upper,
  CAST((SELECT count(*) FROM b WHERE b.bin = g.bin) AS BIGINT) AS count, st.mean
FROM grid g, st
WHERE st.lo IS NOT NULL
