-- uses: price_points
-- Weighted population spread of mean prices per width-10 index bin and role.
WITH r AS (SELECT role, min(fvm) AS lo, max(fvm) AS hi FROM price_points GROUP BY role),
b AS (
  SELECT p.role, p.price, p.weight, r.lo,
    least(CAST(floor((p.fvm - r.lo) / 10.0) AS BIGINT), greatest(1, CAST(ceil((r.hi - r.lo) / 10.0) AS BIGINT)) - 1) AS bin
  FROM price_points p JOIN r USING (role)
),
agg AS (
  SELECT role, bin, lo, count(*) AS cnt, sum(weight * price) / sum(weight) AS m FROM b GROUP BY role, bin, lo
),
sd AS (
  SELECT a.role, a.bin, a.lo, a.cnt, sqrt(greatest(sum(b.weight * (b.price - a.m) * (b.price - a.m)) / sum(b.weight), 0)) AS s
  FROM agg a JOIN b ON a.role = b.role AND a.bin = b.bin GROUP BY a.role, a.bin, a.lo, a.cnt
),
wide AS (SELECT role, count(*) FILTER (WHERE cnt >= 8) AS nbig FROM sd GROUP BY role)
SELECT sd.role, CAST(lo + (bin + 0.5) * 10 AS DOUBLE) AS center, greatest(s, 1.0) AS std, CAST(cnt AS BIGINT) AS count,
  CASE WHEN w.nbig >= 5 THEN cnt >= 8 ELSE cnt >= 3 END AS used
FROM sd JOIN wide w USING (role)
