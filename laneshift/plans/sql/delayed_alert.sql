-- One alert per plate and instant two seconds after a reading above 100.
SELECT DISTINCT car_no, make_timestamp(epoch_us(ingest_ts) + 2000000) AS fire_ts
FROM passes WHERE speed > 100 AND car_no IS NOT NULL
