SELECT max(event_time) AS latest_event_time,
       (epoch_us(TIMESTAMPTZ '2020-04-16 12:00:00+00') - epoch_us(max(event_time))) / 3600000000.0 AS age_hours,
       CASE WHEN (epoch_us(TIMESTAMPTZ '2020-04-16 12:00:00+00') - epoch_us(max(event_time))) / 3600000000.0 > 24
            THEN 'warn' ELSE 'pass' END AS status
FROM raw_events
