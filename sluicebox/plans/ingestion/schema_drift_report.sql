WITH delivered AS (
    SELECT table_name AS landing_table, lower(column_name) AS column_name,
           ordinal_position::INTEGER AS column_position,
           CASE data_type
               WHEN 'INTEGER' THEN 'int'
               WHEN 'VARCHAR' THEN 'string'
               WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
               WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
               ELSE lower(data_type)
           END AS source_type
    FROM information_schema.columns
    WHERE regexp_full_match(table_name, 'landing_(2023_0[1-5]|text)')
),
required AS (
    SELECT landing_table,
           unnest(['vendorid', 'passenger_count', 'total_amount',
                   'tpep_pickup_datetime', 'tpep_dropoff_datetime']) AS column_name,
           unnest(['bigint', 'double', 'double', 'timestamp', 'timestamp']) AS target_type
    FROM (SELECT DISTINCT landing_table FROM delivered)
)
SELECT landing_table, column_name, column_position, source_type, target_type,
       CASE WHEN source_type IS NULL THEN 'missing'
            WHEN target_type IS NULL THEN 'drop'
            WHEN source_type = target_type THEN 'keep'
            ELSE 'cast' END AS treatment
FROM delivered FULL JOIN required USING (landing_table, column_name)
