-- uses: match_observed
WITH b AS (
  SELECT *, CASE WHEN fvm > 0 AND fvm <= 50 THEN 'low' WHEN fvm > 50 AND fvm <= 100 THEN 'mid'
                 WHEN fvm > 100 AND fvm <= 200 THEN 'high' WHEN fvm > 200 AND fvm <= 1000000 THEN 'top' END AS band
  FROM match_observed
)
SELECT role, band, CAST(count(*) AS BIGINT) AS n, median(expmf) AS median_expmf FROM b WHERE band IS NOT NULL GROUP BY role, band
