SELECT source_file, ingestion_ts, count(*) AS row_count,
       count(*) FILTER (NOT is_valid) AS invalid_rows,
       10 * invalid_rows <= row_count AS accepted,
       if(accepted, count(*) FILTER (is_valid), 0) AS released_rows
FROM checked
GROUP BY source_file, ingestion_ts
