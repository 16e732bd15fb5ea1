-- uses: build_panel, season_rank
-- fvm minus the same id's fvm in the season of the next higher k.
WITH r AS (SELECT p.*, k.k FROM build_panel p LEFT JOIN season_rank k USING (season))
SELECT a.id, a.season, a.fvm, CAST(a.fvm - b.fvm AS INTEGER) AS delta
FROM r a LEFT JOIN r b ON a.id = b.id AND b.k = a.k + 1
