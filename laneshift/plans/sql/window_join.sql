-- Passes and ownership changes of the same plate in the same 10 s window.
WITH d AS (
    SELECT DISTINCT ON (seq) seq, car_no, action_time FROM passes
    WHERE car_no IS NOT NULL AND action_time IS NOT NULL
)
SELECT d.seq AS pass_seq, o.seq AS owner_seq, d.car_no,
       CAST(floor(d.action_time / 10000.0) AS BIGINT) * 10000 AS window_start, o.owner_name
FROM d JOIN owners o ON d.car_no = o.car_no
                    AND floor(d.action_time / 10000.0) = floor(o.changed_at / 10000.0)
