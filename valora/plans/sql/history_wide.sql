-- uses: _roster, build_panel
-- One row per current player, one column per measure and season, newest first.
SELECT r.id,
  CAST(max(p.pg) FILTER (WHERE p.season = 2024) AS INTEGER) AS pg_2024,
  CAST(max(p.mv) FILTER (WHERE p.season = 2024) AS DOUBLE) AS mv_2024,
  CAST(max(p.mf) FILTER (WHERE p.season = 2024) AS DOUBLE) AS mf_2024,
  CAST(max(p.fvm) FILTER (WHERE p.season = 2024) AS INTEGER) AS fvm_2024,
  CAST(max(p.pg) FILTER (WHERE p.season = 2023) AS INTEGER) AS pg_2023,
  CAST(max(p.mv) FILTER (WHERE p.season = 2023) AS DOUBLE) AS mv_2023,
  CAST(max(p.mf) FILTER (WHERE p.season = 2023) AS DOUBLE) AS mf_2023,
  CAST(max(p.fvm) FILTER (WHERE p.season = 2023) AS INTEGER) AS fvm_2023,
  CAST(max(p.pg) FILTER (WHERE p.season = 2022) AS INTEGER) AS pg_2022,
  CAST(max(p.mv) FILTER (WHERE p.season = 2022) AS DOUBLE) AS mv_2022,
  CAST(max(p.mf) FILTER (WHERE p.season = 2022) AS DOUBLE) AS mf_2022,
  CAST(max(p.fvm) FILTER (WHERE p.season = 2022) AS INTEGER) AS fvm_2022,
  CAST(max(p.pg) FILTER (WHERE p.season = 2021) AS INTEGER) AS pg_2021,
  CAST(max(p.mv) FILTER (WHERE p.season = 2021) AS DOUBLE) AS mv_2021,
  CAST(max(p.mf) FILTER (WHERE p.season = 2021) AS DOUBLE) AS mf_2021,
  CAST(max(p.fvm) FILTER (WHERE p.season = 2021) AS INTEGER) AS fvm_2021,
  CAST(max(p.pg) FILTER (WHERE p.season = 2020) AS INTEGER) AS pg_2020,
  CAST(max(p.mv) FILTER (WHERE p.season = 2020) AS DOUBLE) AS mv_2020,
  CAST(max(p.mf) FILTER (WHERE p.season = 2020) AS DOUBLE) AS mf_2020,
  CAST(max(p.fvm) FILTER (WHERE p.season = 2020) AS INTEGER) AS fvm_2020,
  CAST(max(p.pg) FILTER (WHERE p.season = 2019) AS INTEGER) AS pg_2019,
  CAST(max(p.mv) FILTER (WHERE p.season = 2019) AS DOUBLE) AS mv_2019,
  CAST(max(p.mf) FILTER (WHERE p.season = 2019) AS DOUBLE) AS mf_2019,
  CAST(max(p.fvm) FILTER (WHERE p.season = 2019) AS INTEGER) AS fvm_2019,
  CAST(max(p.pg) FILTER (WHERE p.season = 2018) AS INTEGER) AS pg_2018,
  CAST(max(p.mv) FILTER (WHERE p.season = 2018) AS DOUBLE) AS mv_2018,
  CAST(max(p.mf) FILTER (WHERE p.season = 2018) AS DOUBLE) AS mf_2018,
  CAST(max(p.fvm) FILTER (WHERE p.season = 2018) AS INTEGER) AS fvm_2018
FROM _roster r LEFT JOIN build_panel p ON p.id = r.id
GROUP BY r.id
