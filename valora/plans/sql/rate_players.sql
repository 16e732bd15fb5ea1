-- uses: prepare_players, expected_score, pooled_moments
-- Player table with the expected score and its 1-5 rating from the role's pooled score moments.
SELECT p.*, e.expmf,
  CASE WHEN e.expmf IS NOT NULL AND m.std_mf IS NOT NULL AND m.std_mf <> 0
       THEN round_even(least(greatest(1 + ((e.expmf - m.mean_mf) / m.std_mf + 4) / 6.5 * 4, 1), 5), 1) END AS myrating
FROM prepare_players p LEFT JOIN expected_score e USING (id) LEFT JOIN pooled_moments m ON m.role = p.role
