-- Three directly adjacent attempts of a user, in (login_time, seq) order,
-- that all failed.
WITH a AS (
    SELECT *, coalesce(lower(login_type) = 'fail', false) AS f
    FROM logins WHERE username IS NOT NULL AND login_time IS NOT NULL
),
q AS (
    SELECT *, lag(id, 1) OVER w AS id1, lag(id, 2) OVER w AS id2,
              lag(f, 1) OVER w AS f1, lag(f, 2) OVER w AS f2
    FROM a WINDOW w AS (PARTITION BY username ORDER BY login_time, seq)
)
SELECT username, id2 AS first_id, [id2, id1, id] AS ids, login_time AS last_time
FROM q WHERE f AND f1 AND f2
