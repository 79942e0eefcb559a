-- uses: hourly_weather
SELECT station, previous + INTERVAL 1 HOUR AS gap_start, ts_utc - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', previous, ts_utc) - 1 AS n_hours
FROM (SELECT *, lag(ts_utc) OVER (PARTITION BY station ORDER BY ts_utc) AS previous
      FROM hourly_weather)
WHERE date_diff('hour', previous, ts_utc) > 1
