-- Total duration of successful calls per station over 10 s windows every 5 s.
WITH x AS (
    SELECT sid, duration, (call_time - ((call_time % 5000) + 5000) % 5000) - k * 5000 AS window_start
    FROM calls, range(0, 2) AS r(k)
    WHERE call_type = 'success' AND call_time IS NOT NULL
)
SELECT sid, window_start, window_start + 10000 AS window_end, sum(duration) AS total_duration
FROM x GROUP BY sid, window_start
