-- Every run of 3+ consecutive failed logins of a user, in (login_time, seq)
-- order, spanning under 10 s.
WITH f AS (
    SELECT * FROM logins
    WHERE username IS NOT NULL AND login_time IS NOT NULL AND lower(login_type) = 'fail'
),
q AS (
    SELECT *, row_number() OVER (PARTITION BY username ORDER BY login_time, seq) AS rn FROM f
),
runs AS (
    SELECT a.username, a.rn AS s, b.rn AS e
    FROM q a JOIN q b ON a.username = b.username AND b.rn >= a.rn + 2
                     AND b.login_time - a.login_time < 10000
)
SELECT r.username, arg_min(x.id, x.rn) AS first_id, arg_max(x.id, x.rn) AS last_id,
       CAST(count(*) AS INTEGER) AS fail_cnt, list(x.id ORDER BY x.rn) AS ids,
       min(x.login_time) AS first_time, max(x.login_time) AS last_time
FROM runs r JOIN q x ON x.username = r.username AND x.rn BETWEEN r.s AND r.e
GROUP BY r.username, r.s, r.e
