-- Deliveries of one plate, ignoring case.
SELECT DISTINCT ON (seq) seq, car_no FROM passes WHERE lower(car_no) = lower('京A07919')
