-- uses: build_panel, _roster
SELECT r.role, CAST(count(*) AS BIGINT) AS n, avg(p.mf) AS mean_mf,
  CASE WHEN count(*) >= 2 THEN stddev_samp(p.mf) END AS std_mf
FROM build_panel p JOIN _roster r ON r.id = p.id
WHERE p.pg >= 16 AND p.mf IS NOT NULL AND r.role IS NOT NULL
GROUP BY r.role
