-- uses: rate_players, predict_price
SELECT r.id, r.role, r.role_m, r.name, r.squad, r.price, r.age, r.myrating, r.mate, r.regularness, r.fvm, r.expmf,
  p.expprice, p.expstd
FROM rate_players r LEFT JOIN predict_price p USING (id)
