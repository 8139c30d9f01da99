-- Per station: rows and summed duration.
SELECT sid, count(*) AS call_cnt, sum(duration) AS total_duration FROM calls GROUP BY sid
