-- Every delivery of a watchlisted plate, once.
SELECT DISTINCT ON (seq) * FROM passes WHERE car_no IN (SELECT car_no FROM watchlist)
