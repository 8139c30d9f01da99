-- Readings more than 50 above the plate's previous reading, in seq order.
WITH d AS (
    SELECT DISTINCT ON (seq) seq, car_no, speed FROM passes
    WHERE car_no IS NOT NULL AND speed IS NOT NULL
),
p AS (SELECT *, lag(speed) OVER (PARTITION BY car_no ORDER BY seq) AS prev_speed FROM d)
SELECT seq, car_no, prev_speed, speed FROM p WHERE speed - prev_speed > 50
