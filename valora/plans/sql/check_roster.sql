-- uses: prepare_players
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS missing_age,
  CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids, count(DISTINCT id) = count(*) AS ids_unique
FROM prepare_players
