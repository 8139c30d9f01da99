-- Area name per delivery by exact id, 'not find...' on a miss.
SELECT DISTINCT ON (p.seq) p.seq, p.area_id, coalesce(a.area_name, 'not find...') AS area_name
FROM passes p LEFT JOIN areas a ON p.area_id = a.area_id
