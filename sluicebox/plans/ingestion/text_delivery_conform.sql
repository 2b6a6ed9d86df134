WITH texts AS (
    SELECT nullif(trim(vendorid, ' '), '') AS vendor,
           nullif(trim(passenger_count, ' '), '') AS passengers,
           nullif(trim(total_amount, ' '), '') AS amount,
           nullif(trim(tpep_pickup_datetime, ' '), '') AS pickup,
           nullif(trim(tpep_dropoff_datetime, ' '), '') AS dropoff,
           '-?\d+(\.\d+)?' AS number_form,
           '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?' AS time_form
    FROM landing_text
)
SELECT if(regexp_full_match(vendor, '-?\d+'), try_cast(vendor AS BIGINT), NULL) AS vendor_id,
       if(regexp_full_match(passengers, number_form), try_cast(passengers AS DOUBLE), NULL)
           AS passenger_count,
       if(regexp_full_match(amount, number_form), try_cast(amount AS DOUBLE), NULL) AS total_amount,
       if(regexp_full_match(pickup, time_form) AND pickup >= '0001',
          try_cast(pickup AS TIMESTAMP), NULL) AS pickup_ts,
       if(regexp_full_match(dropoff, time_form) AND dropoff >= '0001',
          try_cast(dropoff AS TIMESTAMP), NULL) AS dropoff_ts,
       concat_ws(',',
                 if(vendor IS NOT NULL AND vendor_id IS NULL, 'vendor_id', NULL),
                 if(passengers IS NOT NULL AND passenger_count IS NULL, 'passenger_count', NULL),
                 if(amount IS NOT NULL AND total_amount IS NULL, 'total_amount', NULL),
                 if(pickup IS NOT NULL AND pickup_ts IS NULL, 'pickup_ts', NULL),
                 if(dropoff IS NOT NULL AND dropoff_ts IS NULL, 'dropoff_ts', NULL)) AS bad_columns
FROM texts
