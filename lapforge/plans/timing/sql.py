"""DuckDB statements of the timing queries, which the tests compare the jobs with."""

from lapforge.functions.sql import replace_nan_with_null

SESSION = "season, round, session_type"
CAR = f"{SESSION}, driver_number"
LAP = f"{CAR}, lap_number"

LAPS = replace_nan_with_null(
    "session_laps", "tyre_life", "speed_i1", "speed_i2", "speed_fl", "speed_st"
)
SAMPLES = replace_nan_with_null(
    "car_samples", "speed", "throttle", "rpm", "x", "y", "z"
)
WEATHER = replace_nan_with_null(
    "weather_readings", "air_temp", "track_temp", "humidity", "wind_speed"
)
LATEST_LAPS = f"""(
    SELECT *, count(*) OVER (PARTITION BY {LAP}) AS versions FROM {LAPS}
    QUALIFY row_number() OVER (PARTITION BY {LAP} ORDER BY received_at DESC, row_id DESC) = 1)"""

_CLEAN = "track_status = '1' AND pit_in_us IS NULL AND pit_out_us IS NULL"
_FEATURE_TYPES = "['FP2', 'FP3', 'Q']"
_EXPORT_TYPES = "['FP1', 'FP2', 'FP3', 'Q', 'R']"
_CHANNELS = "speed, throttle, brake, n_gear, rpm, drs, x, y, z"
_MEASUREMENTS = "air_temp, track_temp, humidity, wind_speed, rainfall"
_CONTEXT = f"{SESSION}, racename, circuit_name, circuit_country, event_date"


def _events_sql(last_season: int = 2024) -> str:
    return f"""(
    SELECT season, round, coalesce(event_name, '') AS racename, coalesce(event_location, '') AS circuit_name,
        coalesce(event_country, '') AS circuit_country, coalesce(event_date::VARCHAR, '') AS event_date
    FROM event_schedule WHERE NOT is_testing AND season BETWEEN 2018 AND {last_season}
    QUALIFY row_number() OVER (PARTITION BY season, round ORDER BY race_id) = 1)"""


def _selected_sessions_sql(rows: str, types: str, last_season: int = 2024) -> str:
    return f"""(SELECT * FROM {rows} JOIN {_events_sql(last_season)} USING (season, round)
        WHERE list_contains({types}, session_type))"""


def _lap_samples_sql(laps: str, samples: str = SAMPLES) -> str:
    return f"""(SELECT * FROM {laps} JOIN {samples} USING ({CAR})
        WHERE session_time_us BETWEEN lap_start_us AND lap_end_us)"""


def _lap_trace_sql(laps: str, samples: str = SAMPLES) -> str:
    in_lap = "OVER (PARTITION BY row_id ORDER BY session_time_us)"
    return f"""(
        SELECT *, (session_time_us - lap_start_us) / 1e6 AS time_s,
            if(speed IS NULL, NULL, sum(speed / 3.6 * (step_us / 1e6)) {in_lap}) AS distance_m
        FROM (
            SELECT *, session_time_us - coalesce(lag(session_time_us) {in_lap}, lap_start_us) AS step_us
            FROM {_lap_samples_sql(laps, samples)}))"""


def _lap_time_stats_sql(laps: str) -> str:
    return f"""
    SELECT {SESSION}, driver_code AS driver_id, first(team ORDER BY row_id) AS team,
        min(lap_time_us / 1e6) AS best_lap_s, avg(lap_time_us / 1e6) AS mean_lap_s,
        stddev_samp(lap_time_us / 1e6) AS lap_consistency, avg(sector1_us / 1e6) AS mean_s1,
        avg(sector2_us / 1e6) AS mean_s2, avg(sector3_us / 1e6) AS mean_s3, count(*) AS lap_count
    FROM {laps} WHERE {_CLEAN} AND driver_code IS NOT NULL GROUP BY ALL"""


def _telemetry_stats_sql(laps: str) -> str:
    return f"""
    SELECT {SESSION}, driver_code AS driver_id, avg(throttle) AS mean_throttle, avg(brake) AS mean_brake,
        max(speed) AS max_speed
    FROM (
        SELECT {SESSION}, driver_code, row_id, avg(throttle) AS throttle, avg(brake::INTEGER) AS brake,
            max(speed) AS speed
        FROM {_lap_samples_sql(laps)} WHERE {_CLEAN} AND driver_code IS NOT NULL GROUP BY ALL)
    GROUP BY ALL"""


def session_features_sql(laps: str, last_season: int = 2024) -> str:
    """The session features of some laps, for the seasons from 2018 on."""
    chosen = _selected_sessions_sql(laps, _FEATURE_TYPES, last_season)
    return f"""
    SELECT * EXCLUDE (lap_count), lap_count
    FROM ({_lap_time_stats_sql(chosen)}) LEFT JOIN ({_telemetry_stats_sql(chosen)}) USING ({SESSION}, driver_id)
    WHERE lap_count >= 3"""


def _weather_join_sql(rows: str, time: str) -> str:
    return f"""(
        SELECT r.*, w.time_us AS weather_time_us, {_MEASUREMENTS}
        FROM {rows} r ASOF LEFT JOIN (SELECT DISTINCT * FROM {WEATHER}) w
            ON r.season = w.season AND r.round = w.round AND r.session_type = w.session_type
            AND r.{time} >= w.time_us)"""


SESSION_FEATURES = session_features_sql(LAPS)

BACKLOG_FEATURES = session_features_sql(
    f"(SELECT * FROM {LAPS} WHERE received_at < TIMESTAMP '2024-01-01')"
)

INCREMENTAL_FEATURES = f"""
WITH first_run AS ({BACKLOG_FEATURES})
SELECT *, 1 AS run_no FROM first_run
UNION ALL SELECT *, 2 FROM ({SESSION_FEATURES}) ANTI JOIN first_run USING ({SESSION})"""

PENDING_SESSIONS = f"""
SELECT {SESSION}, count(row_id) AS lap_rows, count(DISTINCT driver_code) AS driver_count
FROM (SELECT season, round, unnest({_FEATURE_TYPES}) AS session_type FROM {_events_sql()})
ANTI JOIN ({SESSION_FEATURES}) USING ({SESSION})
LEFT JOIN session_laps USING ({SESSION})
GROUP BY ALL"""

SESSION_GRID = f"SELECT season, round, unnest({_EXPORT_TYPES}) AS session_type FROM {_events_sql()}"

SESSION_SCAN = " UNION ALL BY NAME ".join(
    f"""SELECT '{name}' AS source_table, * EXCLUDE (racename, circuit_name, circuit_country, event_date)
    FROM {_selected_sessions_sql(rows, _EXPORT_TYPES)}"""
    for name, rows in {
        "session_laps": LAPS,
        "car_samples": SAMPLES,
        "weather_readings": WEATHER,
    }.items()
)

CLEAN_LAP_FILTER = f"SELECT * FROM {LAPS} WHERE {_CLEAN}"

DISTINCT_KEYS = f"SELECT DISTINCT {SESSION}, driver_code FROM session_laps WHERE driver_code IS NOT NULL"

FIRST_PER_GROUP = f"""
SELECT {SESSION}, driver_code, driver_number, team FROM session_laps WHERE driver_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {SESSION}, driver_code ORDER BY row_id) = 1"""

LAP_TIME_STATS = _lap_time_stats_sql(LAPS)

MIN_GROUP_SIZE = f"{LAP_TIME_STATS} HAVING count(*) >= 3"

TELEMETRY_STATS = _telemetry_stats_sql(LAPS)

_LAP_SECONDS = """lap_time_us / 1e6 AS lap_time, sector1_us / 1e6 AS sector1_time,
    sector2_us / 1e6 AS sector2_time, sector3_us / 1e6 AS sector3_time"""
_PIT_SECONDS = "pit_in_us / 1e6 AS pit_in_time, pit_out_us / 1e6 AS pit_out_time"
_SPEED_TRAPS = """speed_i1 AS speed_trap_i1, speed_i2 AS speed_trap_i2, speed_fl AS speed_trap_fl,
    speed_st AS speed_trap_st"""

LAP_EXPORT = f"""
SELECT row_id, driver_code AS driver_id, driver_number, team, lap_number, {_LAP_SECONDS},
    compound AS tyre_compound, tyre_life, fresh_tyre, {_PIT_SECONDS}, {_SPEED_TRAPS}, track_status,
    is_personal_best, pos, lap_start_us, lap_end_us, received_at, {_CONTEXT}
FROM {_selected_sessions_sql(LAPS, _EXPORT_TYPES)}"""

TELEMETRY_EXPORT = f"""
SELECT row_id AS lap_row_id, time_s, distance_m, {_CHANNELS}, driver_code AS driver_id, entry.driver_number,
    entry.team, lap_number, {_CONTEXT}
FROM {_lap_trace_sql(_selected_sessions_sql(LAPS, _EXPORT_TYPES))} JOIN ({FIRST_PER_GROUP}) entry USING ({SESSION}, driver_code)"""

WEATHER_EXPORT = f"""
SELECT time_us / 1e6 AS time_s, {_MEASUREMENTS}, {_CONTEXT} FROM {_selected_sessions_sql(WEATHER, _EXPORT_TYPES)}"""


def _session_row_counts_sql(**tables: str) -> str:
    counts = ", ".join(
        f"count(*) FILTER (kind = '{name}') AS {name}" for name in tables
    )
    rows = " UNION ALL ".join(
        f"SELECT {SESSION}, '{name}' AS kind FROM ({table})"
        for name, table in tables.items()
    )
    return f"SELECT {SESSION}, {counts} FROM ({rows}) GROUP BY ALL"


SESSION_EXPORT = _session_row_counts_sql(
    lap_rows=LAP_EXPORT, telemetry_rows=TELEMETRY_EXPORT, weather_rows=WEATHER_EXPORT
)

ROW_COUNTS = _session_row_counts_sql(
    lap_rows=LAPS, sample_rows=SAMPLES, weather_rows=WEATHER
)

RENAME_COLUMNS = f"""
SELECT * RENAME (driver_code AS driver_id, compound AS tyre_compound, {_SPEED_TRAPS}) FROM {LAPS}"""

INTERVAL_TO_SECONDS = (
    f"SELECT row_id, {LAP}, {_LAP_SECONDS}, {_PIT_SECONDS} FROM session_laps"
)

SELECT_COLUMNS = f"SELECT {CAR}, session_time_us, {_CHANNELS} FROM {SAMPLES}"

ATTACH_METADATA = f"""
SELECT row_id, {LAP}, racename, circuit_name, circuit_country, event_date FROM {_selected_sessions_sql(LAPS, _EXPORT_TYPES)}"""

LAP_CORRECTIONS_MERGE = f"""
SELECT {LAP}, row_id, driver_code, lap_time_us, sector1_us, sector2_us, sector3_us, track_status, received_at,
    versions
FROM {LATEST_LAPS}"""

SAMPLES_TO_LAPS = f"SELECT row_id, {LAP}, session_time_us, speed, throttle, brake FROM {_lap_samples_sql(LAPS)}"

LAP_DISTANCE = (
    f"SELECT row_id, {LAP}, time_s, speed, distance_m FROM {_lap_trace_sql(LAPS)}"
)

LAP_TELEMETRY_STATS = f"""
SELECT row_id, {LAP}, count(*) AS sample_count, avg(throttle) AS mean_throttle,
    avg(brake::INTEGER) AS mean_brake, max(speed) AS max_speed
FROM {_lap_samples_sql(LAPS)} GROUP BY ALL"""

_HOLDS = """s.season = l.season AND s.round = l.round AND s.session_type = l.session_type
    AND s.driver_number = l.driver_number AND s.session_time_us BETWEEN l.lap_start_us AND l.lap_end_us"""

TELEMETRY_LAP_JOIN = f"""
SELECT s.season, s.round, s.session_type, s.driver_number, session_time_us, speed, throttle, brake, driver_code,
    lap_number, lap_time_us / 1e6 AS lap_time_s, compound, tyre_life, track_status
FROM {SAMPLES} s LEFT JOIN {LATEST_LAPS} l ON {_HOLDS}"""

TELEMETRY_COVERAGE = f"""
WITH of_laps AS (
    SELECT {CAR}, count(*) AS lap_rows, count(*) FILTER (is_empty) AS empty_laps
    FROM (SELECT *, NOT EXISTS (FROM car_samples s WHERE {_HOLDS}) AS is_empty FROM session_laps l)
    GROUP BY ALL),
of_samples AS (
    SELECT {CAR}, count(*) AS sample_rows, count(*) FILTER (is_stray) AS stray_samples
    FROM (SELECT *, NOT EXISTS (FROM session_laps l WHERE {_HOLDS}) AS is_stray FROM car_samples s)
    GROUP BY ALL),
of_instants AS (
    SELECT {CAR}, count(*) AS instants, max(gap) AS longest_gap_us
    FROM (
        SELECT *, session_time_us - lag(session_time_us) OVER (PARTITION BY {CAR} ORDER BY session_time_us) AS gap
        FROM (SELECT DISTINCT {CAR}, session_time_us FROM car_samples))
    GROUP BY ALL)
SELECT {CAR}, coalesce(lap_rows, 0) AS lap_rows, coalesce(empty_laps, 0) AS empty_laps,
    coalesce(sample_rows, 0) AS sample_rows, coalesce(stray_samples, 0) AS stray_samples,
    coalesce(instants, 0) AS instants, longest_gap_us
FROM of_samples JOIN of_instants USING ({CAR}) FULL JOIN of_laps USING ({CAR})"""

BRAKING_ZONES = f"""
SELECT {CAR}, min(session_time_us) AS start_us, max(session_time_us) AS end_us, count(*) AS sample_count,
    first(speed ORDER BY session_time_us) AS entry_speed, min(speed) AS min_speed
FROM (
    SELECT *, sum(if(brake, 0, 1)) OVER (PARTITION BY {CAR} ORDER BY session_time_us) AS releases
    FROM (SELECT DISTINCT * FROM {SAMPLES}))
WHERE brake GROUP BY {CAR}, releases"""

_FASTEST_LAPS = f"""(
    SELECT * FROM {LAPS} WHERE {_CLEAN} AND lap_time_us IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {CAR} ORDER BY lap_time_us, row_id) = 1)"""

SPEED_TRACE = f"""
SELECT *, mean_speed / nullif(max(mean_speed) OVER (PARTITION BY {SESSION}, segment_no), 0) AS speed_ratio
FROM (
    SELECT {CAR}, trunc(round(distance_m, 8) / 200)::BIGINT AS segment_no, count(*) AS sample_count,
        avg(speed) AS mean_speed
    FROM {_lap_trace_sql(_FASTEST_LAPS, f"(SELECT DISTINCT * FROM {SAMPLES})")} WHERE speed IS NOT NULL GROUP BY ALL)"""

LAP_WEATHER_ASOF = f"""
SELECT row_id, {LAP}, weather_time_us, {_MEASUREMENTS} FROM {_weather_join_sql(LAPS, "lap_start_us")}"""

SAMPLE_WEATHER_ASOF = f"""
SELECT {CAR}, session_time_us, speed, weather_time_us, {_MEASUREMENTS}
FROM {_weather_join_sql(SAMPLES, "session_time_us")}"""

WEATHER_ASOF_JOIN = f"""
SELECT row_id, {LAP}, compound, pit_in_us, weather_time_us, {_MEASUREMENTS}
FROM {_weather_join_sql(LAPS, "pit_in_us")} WHERE pit_in_us IS NOT NULL"""

WET_DRY_PACE = f"""
SELECT {SESSION}, coalesce(compound, 'UNKNOWN') AS compound,
    CASE WHEN rainfall THEN 'wet' WHEN NOT rainfall THEN 'dry' ELSE 'unknown' END AS conditions,
    count(*) AS lap_count, median(lap_time_us / 1e6) AS median_lap_s, avg(track_temp) AS mean_track_temp
FROM {_weather_join_sql(LAPS, "lap_start_us")} WHERE {_CLEAN} AND lap_time_us IS NOT NULL GROUP BY ALL"""

TYRE_STINTS = f"""
SELECT {CAR}, stint_no, min(lap_number) AS first_lap, max(lap_number) AS last_lap, count(*) AS lap_count,
    arg_min(compound, lap_number) AS compound, count(clean_s) AS timed_clean_laps, avg(clean_s) AS mean_lap_s,
    if(count(clean_s) >= 3, regr_slope(clean_s, lap_number), NULL) AS degradation_s
FROM (
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY {CAR} ORDER BY lap_number))::INTEGER AS stint_no,
        if({_CLEAN}, lap_time_us / 1e6, NULL) AS clean_s
    FROM (
        SELECT *, pit_out_us IS NOT NULL OR lap_number = min(lap_number) OVER (PARTITION BY {CAR}) AS opens
        FROM {LATEST_LAPS}))
GROUP BY {CAR}, stint_no"""

IDEAL_LAP = f"""
SELECT *, best_lap_us - ideal_lap_us AS unused_us,
    (rank() OVER (PARTITION BY {SESSION} ORDER BY ideal_lap_us))::INTEGER AS place
FROM (
    SELECT {CAR}, min(sector1_us) + min(sector2_us) + min(sector3_us) AS ideal_lap_us,
        min(lap_time_us) AS best_lap_us
    FROM {LATEST_LAPS} WHERE {_CLEAN} GROUP BY ALL)
WHERE ideal_lap_us IS NOT NULL"""

RACE_POSITION_CHANGES = f"""
SELECT season, round, driver_number, arg_min(pos, lap_number) AS first_pos, arg_max(pos, lap_number) AS last_pos,
    sum(if(change < 0, -change, 0))::BIGINT AS places_gained, sum(if(change > 0, change, 0))::BIGINT AS places_lost,
    count(*) FILTER (pos = 1) AS laps_led
FROM (
    SELECT *, pos - lag(pos) OVER (PARTITION BY {CAR} ORDER BY lap_number) AS change
    FROM {LATEST_LAPS} WHERE session_type = 'R' AND pos IS NOT NULL)
GROUP BY ALL"""

RACE_GAPS = f"""
WITH ended AS (
    SELECT {LAP}, lap_end_us FROM {LATEST_LAPS}
    WHERE session_type IN ('R', 'S') AND lap_end_us IS NOT NULL AND (lap_end_us < lap_start_us) IS NOT TRUE)
SELECT {LAP}, (row_number() OVER in_lap)::INTEGER AS running_pos,
    lap_end_us - first(lap_end_us) OVER in_lap AS leader_gap_us, lag(driver_number) OVER in_lap AS car_ahead,
    lap_end_us - lag(lap_end_us) OVER in_lap AS interval_us,
    lap_end_us - (
        SELECT max(o.lap_end_us) FROM ended o
        WHERE o.season = e.season AND o.round = e.round AND o.session_type = e.session_type
            AND o.driver_number != e.driver_number AND o.lap_end_us < e.lap_end_us) AS track_gap_us
FROM ended e WINDOW in_lap AS (PARTITION BY {SESSION}, lap_number ORDER BY lap_end_us, driver_number)"""

LAP_TIME_DELTA = f"""
WITH steps AS (
    SELECT row_id, {LAP}, lap_time_us, time_s, distance_m AS metres, lag(time_s, 1, 0) OVER in_lap AS since_s,
        lag(distance_m, 1, 0) OVER in_lap AS since_m, max(distance_m) OVER (PARTITION BY row_id) AS length_m
    FROM {_lap_trace_sql(f"(SELECT * FROM {LATEST_LAPS} WHERE {_CLEAN} AND lap_time_us IS NOT NULL)")}
    WHERE distance_m IS NOT NULL WINDOW in_lap AS (PARTITION BY row_id ORDER BY time_s)),
passed AS (
    SELECT row_id, {LAP}, mark_no::INTEGER AS mark_no, length_m * mark_no / 25 AS distance_m, lap_time_us,
        since_s + (time_s - since_s) * least(1, (distance_m - since_m) / (metres - since_m)) AS elapsed_s
    FROM (SELECT *, unnest(range(1, 26)) AS mark_no FROM steps WHERE length_m > 0)
    WHERE metres >= length_m * mark_no / 25 - 1e-6
    QUALIFY row_number() OVER (PARTITION BY row_id, mark_no ORDER BY time_s, since_s) = 1)
SELECT * EXCLUDE (lap_time_us, gap_s), if(abs(gap_s) < 1e-6, 0, gap_s) AS delta_s
FROM (
    SELECT *, first(row_id) OVER fastest AS reference_row_id, elapsed_s - first(elapsed_s) OVER fastest AS gap_s
    FROM passed WINDOW fastest AS (PARTITION BY {SESSION}, mark_no ORDER BY lap_time_us, row_id))"""

TRACK_MAP = f"""
WITH spots AS (
    SELECT DISTINCT *, floor(x / 500)::BIGINT AS cell_x, floor(y / 500)::BIGINT AS cell_y FROM {SAMPLES}
    WHERE x IS NOT NULL AND y IS NOT NULL AND speed > 0),
gears AS (
    SELECT {SESSION}, cell_x, cell_y, n_gear AS usual_gear FROM spots WHERE n_gear IS NOT NULL
    GROUP BY {SESSION}, cell_x, cell_y, n_gear
    QUALIFY row_number() OVER (PARTITION BY {SESSION}, cell_x, cell_y ORDER BY count(*) DESC, n_gear) = 1),
fastest AS (
    SELECT {CAR}, cell_x, cell_y FROM spots GROUP BY {CAR}, cell_x, cell_y
    QUALIFY max(avg(speed)) OVER (PARTITION BY {SESSION}, cell_x, cell_y) - avg(speed) <= 1e-9)
FROM (
    SELECT {SESSION}, cell_x, cell_y, count(*) AS sample_count, count(DISTINCT driver_number) AS car_count,
        avg(speed) AS mean_speed, avg(throttle) AS mean_throttle, avg(brake::INTEGER) AS brake_share, avg(z) AS mean_z
    FROM spots GROUP BY ALL)
LEFT JOIN gears USING ({SESSION}, cell_x, cell_y)
JOIN (SELECT {SESSION}, cell_x, cell_y, min(driver_number) AS fastest_car FROM fastest GROUP BY ALL)
    USING ({SESSION}, cell_x, cell_y)"""
