-- Each user's 3rd, 6th, 9th ... failed login in arrival order.
WITH f AS (
    SELECT *, row_number() OVER (PARTITION BY username ORDER BY seq) AS n
    FROM logins WHERE username IS NOT NULL AND lower(login_type) = 'fail'
)
SELECT username, id, seq, n AS fail_no FROM f WHERE n % 3 = 0
