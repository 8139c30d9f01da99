-- Minus-one feedback loop until the value is no longer above zero.
WITH RECURSIVE it(change_seq, start_value, cur, steps) AS (
    SELECT change_seq, limit_speed, limit_speed - 1, 1 FROM monitor_updates WHERE limit_speed IS NOT NULL
    UNION ALL
    SELECT change_seq, start_value, cur - 1, steps + 1 FROM it WHERE cur > 0
)
SELECT change_seq, start_value, CAST(cur AS INTEGER) AS exit_value, CAST(steps AS INTEGER) AS steps
FROM it WHERE cur <= 0
