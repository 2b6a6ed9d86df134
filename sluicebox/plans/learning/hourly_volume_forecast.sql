WITH hours AS (
    SELECT hour_start, count(pickup_ts) AS actual_trips
    FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2023-06-01', INTERVAL 1 HOUR) AS c (hour_start)
    LEFT JOIN silver ON date_trunc('hour', pickup_ts) = hour_start
    GROUP BY hour_start
),
usual AS (
    SELECT strftime(hour_start, '%a %H') AS slot, avg(actual_trips) AS expected_trips
    FROM hours
    WHERE month(hour_start) < 5
    GROUP BY slot
)
SELECT hour_start, actual_trips, expected_trips,
       abs(actual_trips - expected_trips) > 0.25 * expected_trips + 4 * sqrt(expected_trips + 1)
           AS unusual
FROM hours JOIN usual ON slot = strftime(hour_start, '%a %H')
WHERE month(hour_start) = 5
