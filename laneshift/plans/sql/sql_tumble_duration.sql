-- Total duration of successful calls per station and 5 s tumbling window.
SELECT sid, call_time - ((call_time % 5000) + 5000) % 5000 AS window_start,
       call_time - ((call_time % 5000) + 5000) % 5000 + 5000 AS window_end,
       sum(duration) AS total_duration
FROM calls WHERE call_type = 'success' AND call_time IS NOT NULL
GROUP BY 1, 2, 3
