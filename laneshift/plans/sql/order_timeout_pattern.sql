-- Each create paired with the first later pay in (action_time, seq) order:
-- paid when under 900 s later, else timed out with pay_time 0.
WITH d AS (
    SELECT DISTINCT ON (seq) * FROM order_events
    WHERE status IS NOT NULL AND action_time IS NOT NULL
),
c AS (SELECT * FROM d WHERE lower(status) = 'create'),
np AS (
    SELECT c.seq AS cseq, min({'t': p.action_time, 's': p.seq}) AS nxt
    FROM c JOIN d p ON p.oid = c.oid AND lower(p.status) = 'pay'
        AND (p.action_time > c.action_time OR (p.action_time = c.action_time AND p.seq > c.seq))
    GROUP BY c.seq
)
SELECT c.oid, c.seq AS create_seq,
       CASE WHEN np.nxt.t - c.action_time < 900 THEN 'pay ok' ELSE '15mins unpay' END AS msg,
       c.action_time AS create_time,
       CASE WHEN np.nxt.t - c.action_time < 900 THEN np.nxt.t ELSE 0 END AS pay_time
FROM c LEFT JOIN np ON np.cseq = c.seq
