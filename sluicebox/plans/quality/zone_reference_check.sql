SELECT column_name, zone_id, count(*) AS row_count,
       min(ingestion_ts) AS first_ingestion_ts, max(ingestion_ts) AS last_ingestion_ts
FROM (
    SELECT 'pickup_zone_id' AS column_name, pickup_zone_id AS zone_id, ingestion_ts FROM bronze
    UNION ALL
    SELECT 'dropoff_zone_id', dropoff_zone_id, ingestion_ts FROM bronze
)
WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM zones)
GROUP BY ALL
