-- Settings of each gate and the time they were in force, from its change log.
WITH e AS (
    SELECT DISTINCT ON (monitor_id, changed_at) *, lower(trim(op)) AS kind FROM monitor_updates
    ORDER BY monitor_id, changed_at, change_seq DESC
),
p AS (SELECT *, lead(changed_at) OVER (PARTITION BY monitor_id ORDER BY changed_at) AS valid_to FROM e)
SELECT monitor_id, changed_at AS valid_from, valid_to, area_id, road_id, limit_speed FROM p WHERE kind = 'upsert'
