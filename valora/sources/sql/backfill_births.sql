-- One birth date per id; a valid curated date wins over a looked-up one, the earliest within a source.
WITH b AS (
  SELECT id, name, source,
    CASE WHEN regexp_matches(dob, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS d
  FROM birth_dates
),
agg AS (
  SELECT id,
    min(d) FILTER (WHERE source IS NULL) AS c_dob,
    min(d) FILTER (WHERE source IS NOT NULL) AS l_dob,
    min(struct_pack(d := d, n := name)) FILTER (WHERE source IS NULL AND d IS NOT NULL).n AS c_name,
    min(struct_pack(d := d, n := name)) FILTER (WHERE source IS NOT NULL AND d IS NOT NULL).n AS l_name,
    min(name) FILTER (WHERE source IS NULL) AS any_c_name,
    min(name) AS any_name
  FROM b GROUP BY id
)
SELECT CAST(id AS BIGINT) AS id,
  CASE WHEN c_dob IS NOT NULL THEN c_name WHEN l_dob IS NOT NULL THEN l_name ELSE coalesce(any_c_name, any_name) END AS name,
  coalesce(c_dob, l_dob) AS dob,
  CASE WHEN c_dob IS NOT NULL THEN 'curated' WHEN l_dob IS NOT NULL THEN 'lookup' END AS source
FROM agg
