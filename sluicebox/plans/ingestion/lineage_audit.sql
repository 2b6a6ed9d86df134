WITH loaded AS (
    SELECT source_file, max(ingestion_ts) AS last_ingestion_ts, count(*) AS row_count
    FROM bronze
    GROUP BY source_file
),
listed AS (SELECT file_path, make_timestamp(epoch_us(modified_ts)) AS modified_ts FROM file_listing)
SELECT source_file, CASE WHEN file_path IS NULL THEN 'missing' ELSE 'changed' END AS finding,
       last_ingestion_ts, row_count, modified_ts
FROM loaded LEFT JOIN listed ON file_path = source_file
WHERE file_path IS NULL OR modified_ts > last_ingestion_ts
