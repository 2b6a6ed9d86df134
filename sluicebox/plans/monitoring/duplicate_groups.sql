SELECT vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts,
       count(*) AS copies, count(DISTINCT source_file) AS file_count,
       first(source_file ORDER BY ingestion_ts, source_file) AS first_source_file,
       min(ingestion_ts) AS first_ingestion_ts, max(ingestion_ts) AS last_ingestion_ts
FROM valid
GROUP BY ALL
HAVING count(*) > 1
