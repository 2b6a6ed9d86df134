WITH RECURSIVE records AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY pickup_ts, dropoff_ts) AS id,
           dense_rank() OVER (ORDER BY vendor_id, passenger_count, total_amount,
                                       pickup_zone_id, dropoff_zone_id) AS kin
    FROM (SELECT DISTINCT vendor_id, passenger_count, total_amount, pickup_ts, dropoff_ts,
                 pickup_zone_id, dropoff_zone_id
          FROM valid)
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM records a JOIN records b USING (kin)
    WHERE a.id <> b.id
      AND abs(epoch_us(a.pickup_ts) - epoch_us(b.pickup_ts)) <= 30000000
      AND abs(epoch_us(a.dropoff_ts) - epoch_us(b.dropoff_ts)) <= 30000000
),
reached (id, origin) AS (
    SELECT id, id FROM links GROUP BY id HAVING id < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (id)
),
members AS (SELECT id, min(origin) AS origin FROM reached GROUP BY id)
SELECT r.* EXCLUDE (id, kin), o.pickup_ts AS cluster_pickup_ts, o.dropoff_ts AS cluster_dropoff_ts,
       count(*) OVER (PARTITION BY origin) AS cluster_size
FROM members m JOIN records r ON r.id = m.id JOIN records o ON o.id = m.origin
