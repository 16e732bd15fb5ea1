-- uses: build_panel
WITH s AS (SELECT DISTINCT season FROM build_panel WHERE fvm > 0)
SELECT season, (season = (SELECT max(season) FROM s) AND (SELECT count(*) FROM s) >= 2) AS held_out FROM s
