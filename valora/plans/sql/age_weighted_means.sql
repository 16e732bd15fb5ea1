-- uses: age_points
SELECT grp, past_age, CAST(count(*) AS BIGINT) AS n, sum(weight) AS weight_sum, sum(weight * mf) / sum(weight) AS mean_mf
FROM age_points GROUP BY grp, past_age
