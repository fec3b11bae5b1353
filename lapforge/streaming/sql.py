"""DuckDB reference queries that the tests use to verify the final output of each streaming job."""

from lapforge.plans.feed.sql import records
from lapforge.plans.results.sql import PIT_STOP_SUMMARY
from lapforge.plans.timing.sql import (
    CAR,
    LAP_TELEMETRY_STATS,
    LATEST_LAPS,
    SAMPLES,
    SESSION,
    SESSION_FEATURES,
)

STREAMING_FEATURES = SESSION_FEATURES

STREAMING_LAP_TELEMETRY = LAP_TELEMETRY_STATS

STREAMING_PIT_SUMMARY = PIT_STOP_SUMMARY

STREAMING_FEED_RESULTS = f"""
SELECT page_id, item_no, season, round, r ->> '$.Driver.driverId' AS driver_driverid,
    r ->> '$.Constructor.constructorId' AS constructor_constructorid, r ->> '$.position' AS pos,
    r ->> '$.points' AS points, r ->> '$.status' AS status
FROM {records("results")}"""

STREAMING_BEST_LAPS = f"""
SELECT *, (rank() OVER (PARTITION BY {SESSION} ORDER BY best_lap_us))::INTEGER AS place,
    best_lap_us - min(best_lap_us) OVER (PARTITION BY {SESSION}) AS gap_us
FROM (
    SELECT {CAR}, count(*) AS timed_laps, min(lap_time_us) AS best_lap_us,
        first(lap_number ORDER BY lap_time_us, lap_number) AS best_lap_number
    FROM {LATEST_LAPS} WHERE lap_time_us IS NOT NULL GROUP BY ALL)"""

STREAMING_TELEMETRY_WINDOWS = f"""
SELECT {CAR}, date_trunc('minute', sampled_at) AS window_start, count(*) AS sample_count,
    avg(speed) AS mean_speed, max(speed) AS max_speed, avg(throttle) AS mean_throttle,
    avg(brake::INTEGER) AS mean_brake
FROM (SELECT DISTINCT * FROM {SAMPLES}) GROUP BY ALL"""
