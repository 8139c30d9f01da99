-- Every pass row's seq and gate, as written and read back.
SELECT seq, monitor_id FROM passes
