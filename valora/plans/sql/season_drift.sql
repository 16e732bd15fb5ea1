-- uses: common_players, mean_prices, ingest_price_lists
-- Ridge of old prices on the new season's index (unit weights), scored against new prices, per role and pooled.
WITH newest AS (SELECT max(auction_season) AS s FROM mean_prices),
d AS (
  SELECT c.role, sqrt(i.fvm) AS x1, CAST(i.fvm AS DOUBLE) AS x2, c.old_price AS y, c.new_price AS t
  FROM common_players c JOIN ingest_price_lists i ON i.role = c.role AND i.name_key = c.name_key
  WHERE i.season = (SELECT s FROM newest) AND i.fvm IS NOT NULL
),
m AS (
  SELECT role, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
    CASE WHEN var_pop(x1) > 0 THEN var_pop(x1) ELSE 1 END AS v1, CASE WHEN var_pop(x2) > 0 THEN var_pop(x2) ELSE 1 END AS v2
  FROM d GROUP BY role
),
s AS (
  SELECT m.role, m.m1, m.m2, m.my,
    sum((x1 - m1) * (x1 - m1)) + m.v1 AS a11, sum((x1 - m1) * (x2 - m2)) AS a12, sum((x2 - m2) * (x2 - m2)) + m.v2 AS a22,
    sum((x1 - m1) * (y - my)) AS b1, sum((x2 - m2) * (y - my)) AS b2
  FROM d JOIN m USING (role) GROUP BY m.role, m.m1, m.m2, m.my, m.v1, m.v2
),
sol AS (
  SELECT role, m1, m2, my, (b1 * a22 - a12 * b2) / (a11 * a22 - a12 * a12) AS c1, (a11 * b2 - a12 * b1) / (a11 * a22 - a12 * a12) AS c2 FROM s
),
e AS (SELECT d.role, (sol.my + sol.c1 * (d.x1 - sol.m1) + sol.c2 * (d.x2 - sol.m2)) - d.t AS e FROM d JOIN sol USING (role))
SELECT role, CAST(count(*) AS BIGINT) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse FROM e GROUP BY ROLLUP (role)
