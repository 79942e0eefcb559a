-- A wall time is looked for among the instants around it, a minute apart: it may be shown
-- once, twice, or never, in which case the first instant with a later wall time stands in.
-- uses: timed_records
WITH placed AS (
    SELECT row_id, airport, sched_local, zones.name AS zone
    FROM timed_records
    LEFT JOIN airports USING (airport)
    LEFT JOIN (SELECT DISTINCT name FROM pg_timezone_names()) zones ON zones.name = time_zone
    WHERE table_name = 'departures'
), guessed AS (
    SELECT zone, sched_local, timezone(zone, sched_local) AS guess,
           if(timezone(zone, guess + to_hours(3)) - to_hours(6)
              = timezone(zone, guess - to_hours(3)), 0, 180) AS reach
    FROM (SELECT DISTINCT zone, sched_local FROM placed)
    WHERE zone IS NOT NULL AND sched_local IS NOT NULL
), tried AS (
    SELECT zone, sched_local, timezone('UTC', guess + to_minutes(step)) AS instant,
           timezone(zone, guess + to_minutes(step)) AS shown
    FROM (SELECT *, unnest(generate_series(-reach, reach)) AS step FROM guessed)
), converted AS (
    SELECT zone, sched_local,
           CASE WHEN count(*) FILTER (shown = sched_local) < 2
                THEN date_trunc('hour', min(instant) FILTER (shown >= sched_local)) END AS hour_utc
    FROM tried
    GROUP BY zone, sched_local
)
SELECT row_id, airport, sched_local, hour_utc, hour_utc - INTERVAL 1 HOUR AS hour_before_utc
FROM placed
LEFT JOIN converted USING (zone, sched_local)
