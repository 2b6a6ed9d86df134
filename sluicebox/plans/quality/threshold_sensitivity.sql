WITH admitted AS (
    SELECT setting_name, total_amount, count(*) AS copies
    FROM rule_settings JOIN checked
      ON coalesce(vendor_id IN (1, 2, 6, 7), true)
     AND passenger_count BETWEEN min_passengers AND max_passengers
     AND total_amount > 0 AND total_amount <= max_total_amount
     AND epoch_us(pickup_ts) >= epoch_us(period_start)
     AND epoch_us(pickup_ts) < epoch_us(period_end)
     AND seconds BETWEEN 1 AND 3600 * max_trip_hours::BIGINT
    GROUP BY setting_name, vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts
)
SELECT setting_name,
       ((SELECT count(*) FROM bronze) - coalesce(sum(copies), 0))::BIGINT AS quarantine_rows,
       count(copies) AS trips_trusted, avg(total_amount) AS avg_trusted
FROM rule_settings LEFT JOIN admitted USING (setting_name)
GROUP BY setting_name
