-- Successful calls renamed a..f with g = a || b.
SELECT sid AS a, call_out AS b, call_id AS c, call_type AS d, call_time AS e, duration AS f,
       sid || call_out AS g
FROM calls WHERE call_type = 'success'
