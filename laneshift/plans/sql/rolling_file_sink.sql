-- Largest running count per export gate: its number of distinct records.
WITH r AS (
    SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM traffic_feed
    WHERE topic = 'car_flow_export' AND msg_value IS NOT NULL
),
g AS (SELECT replace(split_part(decode(msg_value), ',', 1), '''', '') AS monitor_id FROM r)
SELECT monitor_id, count(*) AS count FROM g WHERE monitor_id <> '' GROUP BY monitor_id
