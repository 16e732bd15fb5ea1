-- uses: rate_players
SELECT id, role, myrating FROM rate_players
