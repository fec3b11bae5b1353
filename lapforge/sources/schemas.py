"""The declared schemas of the input tables.

Columns ending in ``_us`` are in microseconds. ``row_id``, ``page_id`` and ``driver_key`` are unique and reflect the
source order. Any other key may contain duplicates.
"""

_BASE_ROW_SCHEMA = "row_id bigint, season int, round bigint"
_RACE_CONTEXT_SCHEMA = """racename string, date_text string, circuit_id string, circuit_name string,
    circuit_location string, circuit_country string"""
SESSION_SCHEMA = "season int, round bigint, session_type string"

SCHEMAS = {
    "feed_pages": """page_id bigint, dataset string, season int, round bigint, page_offset bigint,
        fetched_at timestamp_ntz, http_status int, payload string""",
    "drivers": """driver_key bigint, driverid string, url string, givenname string, familyname string,
        dateofbirth date, nationality string, permanentnumber int, code string""",
    "event_schedule": """race_id bigint, season int, round bigint, event_name string, event_location string,
        event_country string, event_date date, is_testing boolean, url string""",
    "race_results": f"""{_BASE_ROW_SCHEMA}, {_RACE_CONTEXT_SCHEMA}, driver_driverid string, constructor_constructorid string,
        pos string, positiontext string, grid string, points string, laps string, status string,
        time_millis string, time_time string, fastestlap_rank string, fastestlap_lap string,
        fastestlap_time_time string""",
    "qualifying_results": f"""{_BASE_ROW_SCHEMA}, {_RACE_CONTEXT_SCHEMA}, driver_driverid string,
        constructor_constructorid string, pos string, q1 string, q2 string, q3 string""",
    "pit_stops": f"{_BASE_ROW_SCHEMA}, {_RACE_CONTEXT_SCHEMA}, driverid string, stop_no int, lap string, duration string",
    "driver_standings": f"{_BASE_ROW_SCHEMA}, driver_driverid string, pos string, points string, wins string",
    "constructor_standings": f"{_BASE_ROW_SCHEMA}, constructor_constructorid string, pos string, points string, wins string",
    "session_laps": f"""row_id bigint, {SESSION_SCHEMA}, driver_code string, driver_number string, team string,
        lap_number int, lap_time_us bigint, sector1_us bigint, sector2_us bigint, sector3_us bigint,
        compound string, tyre_life double, fresh_tyre boolean, pit_in_us bigint, pit_out_us bigint,
        speed_i1 double, speed_i2 double, speed_fl double, speed_st double, track_status string,
        is_personal_best boolean, pos int, lap_start_us bigint, lap_end_us bigint, received_at timestamp_ntz""",
    "car_samples": f"""{SESSION_SCHEMA}, driver_number string, session_time_us bigint,
        sampled_at timestamp_ntz, speed double, throttle double, brake boolean, n_gear int, rpm double,
        drs int, x double, y double, z double""",
    "weather_readings": f"""{SESSION_SCHEMA}, time_us bigint, air_temp double, track_temp double,
        humidity double, wind_speed double, rainfall boolean""",
    "constructor_results": """row_id bigint, race_id bigint, constructor_key bigint, driver_key bigint,
        points double, laps int, position_order int""",
}
