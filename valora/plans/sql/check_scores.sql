-- uses: rate_players
WITH b AS (SELECT * FROM (VALUES ('P', 3.0, 6.0), ('D', 4.0, 7.5), ('C', 4.0, 9.0), ('A', 4.5, 10.0)) t(role, lo, hi)),
r AS (SELECT r.*, (r.expmf < b.lo OR r.expmf > b.hi) AS oob FROM rate_players r LEFT JOIN b USING (role))
SELECT role, CAST(count(*) AS BIGINT) AS rows, avg(expmf) AS mean_expmf, CAST(count(*) FILTER (WHERE oob) AS BIGINT) AS out_of_bounds,
  min(myrating) AS min_rating, max(myrating) AS max_rating, avg(myrating) AS mean_rating,
  CAST(count(*) FILTER (WHERE myrating IS NULL) AS BIGINT) AS null_ratings
FROM r GROUP BY GROUPING SETS ((role), ())
HAVING role IS NOT NULL OR GROUPING(role) = 1
