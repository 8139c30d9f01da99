-- Per delivery: the plate's gates of deliveries at or before it in seq
-- order whose arrival is less than 10 s earlier, joined by arrows.
WITH d AS (
    SELECT DISTINCT ON (seq) seq, epoch_us(ingest_ts) AS t, car_no, monitor_id FROM passes
    WHERE car_no IS NOT NULL AND monitor_id IS NOT NULL
)
SELECT a.seq, a.car_no, string_agg(b.monitor_id, '--->' ORDER BY b.seq) AS trajectory
FROM d a JOIN d b ON a.car_no = b.car_no AND b.seq <= a.seq AND a.t - b.t < 10000000
GROUP BY a.seq, a.car_no
