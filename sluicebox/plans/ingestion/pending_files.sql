SELECT file_path, size_bytes, make_timestamp(epoch_us(modified_ts)) AS modified_ts
FROM file_listing
WHERE ends_with(file_path, '.parquet') AND file_path NOT IN (SELECT source_file FROM bronze)
