-- Most calls running at once per station: the calls are counted at every instant
-- where one starts or ends.
WITH c AS (
    SELECT row_number() OVER () AS id, sid, call_time AS a, call_time + duration * 1000 AS b
    FROM (SELECT DISTINCT * FROM calls WHERE call_type = 'success' AND call_time IS NOT NULL AND duration > 0)
),
instants AS (SELECT sid, a AS t FROM c UNION SELECT sid, b FROM c),
spans AS (SELECT sid, t, lead(t) OVER (PARTITION BY sid ORDER BY t) AS until FROM instants),
levels AS (
    SELECT s.sid, s.t, s.until - s.t AS ms, count(*) AS running
    FROM spans s JOIN c ON c.sid = s.sid AND c.a <= s.t AND s.t < c.b GROUP BY s.sid, s.t, s.until
),
peaks AS (SELECT sid, max(running) AS peak_cnt, CAST(sum(ms) AS BIGINT) AS busy_ms FROM levels GROUP BY sid)
SELECT p.sid, (SELECT count(*) FROM c WHERE c.sid = p.sid) AS call_cnt, p.peak_cnt,
       min(l.t) AS peak_start, CAST(sum(l.ms) AS BIGINT) AS peak_ms, p.busy_ms
FROM peaks p JOIN levels l ON l.sid = p.sid AND l.running = p.peak_cnt
GROUP BY p.sid, p.peak_cnt, p.busy_ms
