SELECT * FROM passes WHERE car IN (SELECT plate FROM watchlist)
