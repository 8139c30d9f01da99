-- One poll of the gate limit query.
SELECT area_id, road_id, monitor_id, limit_speed FROM monitors WHERE limit_speed > 0
