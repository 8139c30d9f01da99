-- Gate table after applying the change log: the last upsert or delete wins.
WITH u AS (
    SELECT *, lower(trim(op)) AS o FROM monitor_updates WHERE lower(trim(op)) IN ('upsert', 'delete')
),
last AS (
    SELECT * FROM u
    QUALIFY row_number() OVER (PARTITION BY monitor_id ORDER BY changed_at DESC, change_seq DESC) = 1
)
SELECT monitor_id, area_id, road_id, limit_speed FROM monitors
WHERE monitor_id NOT IN (SELECT monitor_id FROM last)
UNION ALL
SELECT monitor_id, area_id, road_id, limit_speed FROM last WHERE o = 'upsert'
