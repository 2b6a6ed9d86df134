WITH raw AS (
    SELECT pickup_zone_id AS raw_zone, avg(total_amount) AS avg_naive, count(*) AS trips_naive
    FROM bronze
    GROUP BY pickup_zone_id
),
clean AS (
    SELECT pickup_zone_id, avg(total_amount) AS avg_trusted, count(*) AS trips_trusted
    FROM (SELECT DISTINCT vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts,
                 pickup_zone_id
          FROM valid)
    GROUP BY pickup_zone_id
)
SELECT pickup_zone_id, zone_name, district, avg_naive, avg_trusted, trips_naive, trips_trusted
FROM clean
JOIN raw ON raw_zone IS NOT DISTINCT FROM pickup_zone_id
LEFT JOIN zones ON zone_id = pickup_zone_id
