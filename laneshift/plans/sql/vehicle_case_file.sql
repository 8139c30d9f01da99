-- Vehicles with a speeding, cloned-plate or dangerous pass or a watchlist entry.
WITH d AS (
    SELECT DISTINCT ON (p.seq) p.seq, p.car_no, p.monitor_id, p.speed, p.action_time, m.limit_speed
    FROM passes p LEFT JOIN monitors m ON p.monitor_id = m.monitor_id WHERE p.car_no IS NOT NULL
),
before AS (
    SELECT *, max({'t': action_time, 'ns': -seq}) OVER (
               PARTITION BY car_no ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM d WHERE action_time IS NOT NULL
),
q AS (
    SELECT *, row_number() OVER (PARTITION BY car_no ORDER BY action_time, seq) AS rn
    FROM d WHERE action_time IS NOT NULL AND speed > CAST(coalesce(limit_speed, 60) AS DOUBLE) * CAST(1.2 AS DOUBLE)
),
danger AS (
    SELECT DISTINCT x.car_no, x.seq
    FROM q a JOIN q b ON a.car_no = b.car_no AND b.rn >= a.rn + 2 AND b.action_time - a.action_time < 30000
    JOIN q x ON x.car_no = a.car_no AND x.rn BETWEEN a.rn AND b.rn
),
seen AS (
    SELECT car_no, count(*) AS pass_cnt,
           count(*) FILTER (limit_speed > 0 AND speed > CAST(limit_speed AS DOUBLE) * CAST(1.1 AS DOUBLE)) AS speeding_cnt,
           max({'t': action_time, 's': seq, 'm': monitor_id}) FILTER (action_time IS NOT NULL) AS last
    FROM d GROUP BY car_no
),
cloned AS (
    SELECT car_no, count(*) AS cloned_cnt FROM before
    WHERE prev IS NOT NULL AND abs(action_time - prev.t) < 10000 GROUP BY car_no
),
dangerous AS (SELECT car_no, count(*) AS danger_cnt FROM danger GROUP BY car_no),
listed AS (SELECT car_no, count(*) AS listed_cnt FROM (SELECT DISTINCT * FROM watchlist) GROUP BY car_no),
owner AS (SELECT DISTINCT ON (car_no) car_no, owner_name FROM owners ORDER BY car_no, changed_at DESC, seq DESC)
SELECT car_no, owner_name, coalesce(pass_cnt, 0) AS pass_cnt, coalesce(speeding_cnt, 0) AS speeding_cnt,
       coalesce(cloned_cnt, 0) AS cloned_cnt, coalesce(danger_cnt, 0) AS danger_cnt,
       coalesce(listed_cnt, 0) AS listed_cnt, last.m AS last_monitor, last.t AS last_time
FROM (SELECT car_no FROM seen UNION SELECT car_no FROM listed) cars
LEFT JOIN seen USING (car_no) LEFT JOIN cloned USING (car_no) LEFT JOIN dangerous USING (car_no)
LEFT JOIN listed USING (car_no) LEFT JOIN owner USING (car_no)
WHERE coalesce(speeding_cnt, 0) + coalesce(cloned_cnt, 0) + coalesce(danger_cnt, 0) + coalesce(listed_cnt, 0) > 0
