"""DuckDB reference queries that the tests compare the results jobs against.

They share no constants with the jobs, so an incorrect constant causes a mismatch.
"""

from collections.abc import Callable

from lapforge.functions.sql import date, parse_integer, number, seconds, trim_whitespace
from lapforge.plans.feed.sql import ORDERED_DRIVERS, RESULTS_UPSERT, ordered_table
from lapforge.plans.timing.sql import SESSION_FEATURES

_ENTRY = "season, round, driver_driverid"
_TEAM = "season, round, constructor_constructorid"
_CONVERSIONS = {
    "race_results": {
        "number": [
            "pos",
            "grid",
            "points",
            "laps",
            "time_millis",
            "fastestlap_rank",
            "fastestlap_lap",
        ],
        "duration": ["time_time", "fastestlap_time_time"],
        "date": ["date_text"],
    },
    "qualifying_results": {"number": ["pos"], "duration": ["q1", "q2", "q3"]},
    "pit_stops": {"number": ["lap", "duration"]},
    "driver_standings": {"number": ["pos", "points", "wins"]},
    "constructor_standings": {"number": ["pos", "points", "wins"]},
}
_FEATURES = """best_lap_s lap_consistency lap_count max_speed mean_brake mean_lap_s mean_s1 mean_s2 mean_s3
    mean_throttle""".split()


def _first(relation: str, key: str = _ENTRY) -> str:
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_id) = 1)"


def _numbers(*columns: str) -> str:
    return ", ".join(f"{number(name)} AS {name}" for name in columns)


_FLAGS = f"""if(regexp_full_match(positiontext, '[0-9]+'), 1, 0) AS is_classified,
    if(regexp_matches(status, 'retired|accident|disqualified|dnf', 'i'), 1, 0) AS is_dnf"""
_TARGETS = """pos AS target_finish_pos, if(pos <= 3, 1, 0)::DOUBLE AS target_podium,
    if(fastestlap_rank = 1, 1, 0)::DOUBLE AS target_fastest_lap"""

CLEAN_RESULTS = f"""
SELECT * REPLACE ({_numbers(*_CONVERSIONS["race_results"]["number"])}), {date("date_text")} AS race_date,
    {seconds("fastestlap_time_time")} AS fastest_lap_s, {seconds("time_time")} AS finish_time_s, {_FLAGS}
FROM race_results"""

CLEAN_QUALIFYING = f"""
SELECT row_id, {_ENTRY}, {number("pos")} AS quali_position,
    {seconds("q1")} AS q1_s, {seconds("q2")} AS q2_s, {seconds("q3")} AS q3_s
FROM qualifying_results"""

NORMALIZE_DURATIONS = f"""
SELECT *, {seconds("raw_text")} AS duration_s
FROM (
    SELECT 'race_results' AS source_table, row_id, column_name, raw_text
    FROM race_results UNPIVOT (raw_text FOR column_name IN (time_time, fastestlap_time_time))
    UNION ALL SELECT 'qualifying_results', row_id, column_name, raw_text
    FROM qualifying_results UNPIVOT (raw_text FOR column_name IN (q1, q2, q3))
    UNION ALL SELECT 'pit_stops', row_id, 'duration', duration FROM pit_stops WHERE duration IS NOT NULL)"""

COERCE_NUMERIC = (
    f"SELECT * REPLACE ({_numbers('pos', 'points', 'wins')}) FROM driver_standings"
)

PARSE_DATES = f"SELECT DISTINCT season, round, date_text, {date('date_text')} AS race_date FROM race_results"

RESULT_FLAGS = (
    f"SELECT row_id, {_ENTRY}, positiontext, status, {_FLAGS} FROM race_results"
)

TARGET_LABELS = f"SELECT row_id, {_ENTRY}, {_TARGETS} FROM ({CLEAN_RESULTS})"

DEDUP_KEEP_FIRST = f"SELECT * FROM {_first('race_results')}"

SORT_NULLS_LAST = f"""
SELECT row_number() OVER (ORDER BY season, round, pos NULLS LAST, row_id) AS sort_no, row_id, {_ENTRY}, pos
FROM ({CLEAN_RESULTS})"""

UNION_BY_NAME = """
SELECT 'race_results' AS source_table, * FROM race_results
UNION ALL BY NAME SELECT 'qualifying_results' AS source_table, * FROM qualifying_results
UNION ALL BY NAME SELECT 'pit_stops' AS source_table, * RENAME (driverid AS driver_driverid) FROM pit_stops"""

PIT_STOP_SUMMARY = f"""
SELECT season, round, driverid AS driver_driverid, count(stop_no) AS pitstop_count,
    coalesce(sum({number("duration")}), 0) AS pit_duration_total_s,
    avg({number("duration")}) AS pit_duration_mean_s, min({number("lap")}) AS first_pit_lap
FROM pit_stops WHERE driverid IS NOT NULL GROUP BY ALL"""


def _before(competitor: str, column: str, default: int) -> str:
    previous = f"lag({number(column)}) OVER (PARTITION BY season, {competitor} ORDER BY round, row_id)"
    return f"coalesce(if({competitor} IS NULL, NULL, {previous}), {default})"


DRIVER_STANDINGS_PRE = f"""
SELECT row_id, {_ENTRY}, {_before("driver_driverid", "points", 0)} AS driver_points_pre,
    {_before("driver_driverid", "wins", 0)} AS driver_wins_pre,
    {_before("driver_driverid", "pos", 99)} AS driver_rank_pre
FROM driver_standings"""

CONSTRUCTOR_STANDINGS_PRE = f"""
SELECT row_id, {_TEAM}, {_before("constructor_constructorid", "points", 0)} AS constructor_points_pre,
    {_before("constructor_constructorid", "pos", 99)} AS constructor_rank_pre
FROM constructor_standings"""

STANDINGS_RECONCILIATION = f"""
SELECT *, CASE WHEN published_points IS NULL THEN 'unreadable'
    WHEN abs(published_points - summed_points) < 0.001 THEN 'equal'
    WHEN published_points > summed_points THEN 'more_published' ELSE 'less_published' END AS verdict
FROM (
    SELECT s.season, s.round, s.driver_driverid, {number("s.points")} AS published_points,
        count(r.row_id) AS result_rounds, coalesce(sum({number("r.points")}), 0) AS summed_points
    FROM {_first("driver_standings")} s LEFT JOIN {_first("race_results")} r
        ON r.season = s.season AND r.driver_driverid = s.driver_driverid AND r.round <= s.round
    WHERE s.driver_driverid IS NOT NULL GROUP BY ALL)"""

_SLUGS = """(
    SELECT code, last(driverid ORDER BY driver_key) AS driver_driverid, count(*) AS candidates
    FROM drivers WHERE code IS NOT NULL GROUP BY code)"""

DRIVER_CODE_LOOKUP = f"""
SELECT code, driver_driverid, coalesce(candidates, 0) AS candidates, coalesce(lap_rows, 0) AS lap_rows
FROM {_SLUGS} FULL JOIN (
    SELECT driver_code AS code, count(*) AS lap_rows FROM session_laps WHERE driver_code IS NOT NULL GROUP BY ALL
) USING (code)"""

_PACE = ", ".join(
    f"avg({feature}) FILTER (session_type = '{session_type}') AS {session_type.lower()}_{feature}"
    for feature in _FEATURES
    for session_type in ("FP2", "FP3", "Q")
)

SESSION_PIVOT = (
    f"SELECT season, round, driver_id, {_PACE} FROM ({SESSION_FEATURES}) GROUP BY ALL"
)


def _pivot_features(features: str) -> str:
    return f"SELECT {_ENTRY}, {_PACE} FROM ({features}) JOIN {_SLUGS} ON code = driver_id GROUP BY ALL"


WIDE_SESSION_FEATURES = _pivot_features(SESSION_FEATURES)


def _with_feature_groups(entries: str, features: str = SESSION_FEATURES) -> str:
    return f"""{entries}
    LEFT JOIN (SELECT * EXCLUDE (row_id) FROM {_first(f"({CLEAN_QUALIFYING})")}) USING ({_ENTRY})
    LEFT JOIN ({PIT_STOP_SUMMARY}) USING ({_ENTRY})
    LEFT JOIN (SELECT * EXCLUDE (row_id) FROM {_first(f"({DRIVER_STANDINGS_PRE})")}) USING ({_ENTRY})
    LEFT JOIN (SELECT * EXCLUDE (row_id) FROM {_first(f"({CONSTRUCTOR_STANDINGS_PRE})", _TEAM)}) USING ({_TEAM})
    LEFT JOIN ({_pivot_features(features)}) USING ({_ENTRY})"""


_FIRST_RESULTS = _first(f"({CLEAN_RESULTS})")
_SLIM_RESULTS = f"(SELECT {_ENTRY}, constructor_constructorid, grid, {_TARGETS} FROM {_FIRST_RESULTS})"

FEATURE_LEFT_JOINS = f"SELECT * FROM {_with_feature_groups(_SLIM_RESULTS)}"


def modelling_table(features: str) -> str:
    """Build the modelling table query, taking pace columns from the session features query ``features``."""
    return f"SELECT *, {_TARGETS} FROM {_with_feature_groups(_FIRST_RESULTS, features)}"


TRAINING_TABLE = modelling_table(SESSION_FEATURES)

# Per-round table -> (feed dataset, competitor key column, string columns that appear in query output).
_FEED_TABLES = {
    "race_results": (
        "results",
        "driver_driverid",
        "constructor_constructorid racename circuit_name status",
    ),
    "qualifying_results": ("qualifying", "driver_driverid", ""),
    "pit_stops": ("pitstops", "driverid", ""),
    "driver_standings": ("driverStandings", "driver_driverid", ""),
    "constructor_standings": ("constructorStandings", "constructor_constructorid", ""),
}
_OUTCOME = "finish_time_s, is_classified, is_dnf, quali_position, q3_s, pitstop_count, pit_duration_total_s"
_STANDINGS = "driver_points_pre, driver_wins_pre, driver_rank_pre, constructor_points_pre, constructor_rank_pre"
_BEST_LAPS = "fp2_best_lap_s, fp3_best_lap_s, q_best_lap_s"
_TARGET_NAMES = "target_finish_pos, target_podium, target_fastest_lap"


def _incoming_rows(table: str) -> str:
    return f"SELECT * FROM ({ordered_table(_FEED_TABLES[table][0])}) WHERE season IS NOT NULL AND round IS NOT NULL"


def _empty_strings_to_null(query: str, columns: str) -> str:
    replacements = ", ".join(
        f"nullif({name}, '') AS {name}" for name in columns.split()
    )
    return f"SELECT * REPLACE ({replacements}) FROM ({query})"


def _csv_round_trip(table: str) -> str:
    return _empty_strings_to_null(
        _incoming_rows(table), " ".join(_FEED_TABLES[table][1:])
    )


def _upserted_rows(table: str) -> str:
    competitor = _FEED_TABLES[table][1]
    return f"""
    WITH incoming AS ({_incoming_rows(table)})
    SELECT * FROM (
        SELECT * REPLACE ([row_id] AS row_id) FROM main.{table} ANTI JOIN incoming USING (season, round, {competitor})
        UNION ALL BY NAME FROM incoming)
    WHERE {competitor} IS NOT NULL"""


def _table_override_ctes(build_query: Callable[[str], str]) -> str:
    return ", ".join(
        f"{table} AS MATERIALIZED ({build_query(table)})" for table in _FEED_TABLES
    )


FEED_TO_TRAINING_TABLE = f"""
WITH {_table_override_ctes(_incoming_rows)}, drivers AS MATERIALIZED ({ORDERED_DRIVERS})
SELECT {_ENTRY}, constructor_constructorid, racename, race_date, grid, points, {_OUTCOME}, {_STANDINGS},
    {_BEST_LAPS}, q_mean_throttle, {_TARGET_NAMES}
FROM ({TRAINING_TABLE})"""

CSV_TO_TRAINING_TABLE = f"""
WITH {_table_override_ctes(_csv_round_trip)},
drivers AS MATERIALIZED ({_empty_strings_to_null(ORDERED_DRIVERS, "driverid code")})
SELECT {_ENTRY}, racename, circuit_name, constructor_constructorid, grid, points, status, race_date, {_OUTCOME},
    {_STANDINGS}, {_BEST_LAPS}, q_lap_count, q_mean_throttle, {_TARGET_NAMES}
FROM ({TRAINING_TABLE})"""

TRAINING_TABLE_REFRESH = f"""
SELECT {_ENTRY}, racename, constructor_constructorid, grid, points, race_date, {_OUTCOME}, first_pit_lap,
    {_STANDINGS}, {_BEST_LAPS}, q_mean_throttle, {_TARGET_NAMES}, merge_action
FROM (WITH {_table_override_ctes(_upserted_rows)} {TRAINING_TABLE})
JOIN (SELECT {_ENTRY}, merge_action FROM ({RESULTS_UPSERT})) USING ({_ENTRY})"""

DRIVER_FORM = f"""
SELECT {_ENTRY}, count(*) OVER career AS career_starts, count(*) FILTER (pos <= 3) OVER career AS career_podiums,
    avg(pos) OVER recent AS recent_mean_pos, avg(points) OVER recent AS recent_mean_points,
    avg(is_dnf) OVER recent AS recent_dnf_rate, count(circuit_id) OVER circuit AS circuit_starts,
    avg(pos) FILTER (circuit_id IS NOT NULL) OVER circuit AS circuit_mean_pos
FROM {_FIRST_RESULTS} WHERE driver_driverid IS NOT NULL
WINDOW career AS (PARTITION BY driver_driverid ORDER BY season, round ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    recent AS (PARTITION BY driver_driverid ORDER BY season, round ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
    circuit AS (PARTITION BY driver_driverid, circuit_id ORDER BY season, round
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def _latest_before(table: str, column: str, default: int) -> str:
    competitor = _FEED_TABLES[table][1]
    return f"""coalesce((
        SELECT {number(f"s.{column}")} FROM {table} s
        WHERE s.season = q.season AND s.{competitor} = q.{competitor} AND s.round < q.round
        ORDER BY s.round DESC, s.row_id DESC LIMIT 1), {default})"""


UPCOMING_ENTRIES = f"""
SELECT {_ENTRY}, constructor_constructorid, {number("pos")} AS quali_position,
    {seconds("q1")} AS q1_s, {seconds("q2")} AS q2_s, {seconds("q3")} AS q3_s,
    {_latest_before("driver_standings", "points", 0)} AS driver_points_pre,
    {_latest_before("driver_standings", "wins", 0)} AS driver_wins_pre,
    {_latest_before("driver_standings", "pos", 99)} AS driver_rank_pre,
    {_latest_before("constructor_standings", "points", 0)} AS constructor_points_pre,
    {_latest_before("constructor_standings", "pos", 99)} AS constructor_rank_pre
FROM {_first(f"({_incoming_rows('qualifying_results')})")} q ANTI JOIN race_results USING (season, round)
WHERE driver_driverid IS NOT NULL"""

_READERS = {"number": number, "duration": seconds, "date": date}

COERCION_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, '{column}' AS column_name, '{kind}' AS kind,
        count(*) FILTER (coalesce({trim_whitespace(column)}, '') = '') AS missing_count,
        count({_READERS[kind](column)}) AS parsed_count,
        count(*) FILTER ({trim_whitespace(column)} != '' AND {_READERS[kind](column)} IS NULL) AS rejected_count
    FROM {table}"""
    for table, kinds in _CONVERSIONS.items()
    for kind, columns in kinds.items()
    for column in columns
)

DUPLICATE_KEY_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, season, round, {competitor} AS entity_id, sum(n)::BIGINT AS copies,
        min(first_id) AS kept_row_id, count(*) > 1 AS conflicting
    FROM (SELECT * EXCLUDE (row_id), count(*) AS n, min(row_id) AS first_id FROM {table} GROUP BY ALL)
    WHERE {competitor} IS NOT NULL GROUP BY ALL HAVING sum(n) > 1"""
    for table, competitor in [
        ("race_results", "driver_driverid"),
        ("qualifying_results", "driver_driverid"),
        ("driver_standings", "driver_driverid"),
        ("constructor_standings", "constructor_constructorid"),
    ]
)

FEATURE_COVERAGE = f"""
SELECT season, count(*) AS row_count, count(quali_position) AS with_qualifying,
    count(pitstop_count) AS with_pit_stops, count(driver_rank_pre) AS with_driver_standing,
    count(constructor_rank_pre) AS with_constructor_standing, count(fp2_lap_count) AS with_fp2,
    count(fp3_lap_count) AS with_fp3, count(q_lap_count) AS with_q
FROM ({TRAINING_TABLE}) GROUP BY season"""

_NAMED_LAPS = f"(SELECT *, lap_time_us / 1e6 AS lap_time_s FROM session_laps JOIN {_SLUGS} ON code = driver_code)"


def _with_race_facts(laps: str) -> str:
    return f"""
    SELECT l.*, constructor_constructorid, pos AS finish_pos, points, status, quali_position, q1_s, q2_s, q3_s,
        pitstop_count, pit_duration_total_s
    FROM ({laps}) l
    LEFT JOIN {_first(f"({CLEAN_RESULTS})")} USING ({_ENTRY})
    LEFT JOIN {_first(f"({CLEAN_QUALIFYING})")} USING ({_ENTRY})
    LEFT JOIN ({PIT_STOP_SUMMARY}) USING ({_ENTRY})"""


LAPS_WITH_RACE_FACTS = _with_race_facts(
    f"SELECT row_id, season, round, session_type, driver_driverid, lap_number, lap_time_s FROM {_NAMED_LAPS}"
)

LAPS_WITH_FEED_TIMINGS = f"""
WITH timings AS (
    SELECT season, round, timing.driverid AS driver_driverid, {number("lap")} AS lap_number, timing_no,
        {number("timing.pos")} AS feed_pos, {seconds("timing.time_text")} AS feed_time_s, row_id AS place
    FROM (
        SELECT *, unnest(timings) AS timing, generate_subscripts(timings, 1) AS timing_no
        FROM ({ordered_table("laps")})))
SELECT row_id, {_ENTRY}, l.lap_number, lap_time_s, timing_no IS NOT NULL AS is_matched, feed_pos, feed_time_s,
    round((feed_time_s - lap_time_s) * 1000)::BIGINT AS difference_ms
FROM {_NAMED_LAPS} l LEFT JOIN timings USING ({_ENTRY}, lap_number)
WHERE session_type = 'R' QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY place, timing_no) = 1"""

CROSS_SOURCE_JOIN = _with_race_facts(LAPS_WITH_FEED_TIMINGS)

PIT_STOP_LAPS = f"""
WITH latest AS (
    SELECT * FROM {_NAMED_LAPS} WHERE session_type = 'R'
    QUALIFY row_number() OVER (PARTITION BY {_ENTRY}, lap_number ORDER BY received_at DESC, row_id DESC) = 1)
SELECT s.*, i.compound AS compound_before, i.lap_time_us AS in_lap_us, o.compound AS compound_after,
    o.lap_time_us AS out_lap_us
FROM (SELECT row_id, season, round, driverid AS driver_driverid, {number("lap")} AS pit_lap FROM pit_stops) s
LEFT JOIN (SELECT *, lap_number AS pit_lap FROM latest) i USING ({_ENTRY}, pit_lap)
LEFT JOIN (SELECT *, lap_number - 1 AS pit_lap FROM latest) o USING ({_ENTRY}, pit_lap)"""

TEAMMATE_QUALIFYING = f"""
WITH times AS (
    SELECT {_TEAM}, driver_driverid, phase, {seconds("raw_text")} AS t
    FROM {_first("qualifying_results")} UNPIVOT (raw_text FOR phase IN (q1, q2, q3)))
SELECT season, constructor_constructorid, driver_a, driver_b, count(*) AS duels,
    count(*) FILTER (time_a < time_b) AS a_faster, count(*) FILTER (time_b < time_a) AS b_faster,
    median(time_a / time_b) AS median_ratio
FROM (
    SELECT {_TEAM}, a.driver_driverid AS driver_a, b.driver_driverid AS driver_b,
        arg_max(a.t, phase) AS time_a, arg_max(b.t, phase) AS time_b
    FROM times a JOIN times b USING ({_TEAM}, phase)
    WHERE a.driver_driverid < b.driver_driverid AND a.t > 0 AND b.t > 0 GROUP BY ALL)
GROUP BY ALL"""

CONSTRUCTOR_PIT_TIMES = f"""
SELECT season, constructor_constructorid, count(*) AS stop_count, min(t) AS best_s, avg(t) AS mean_s,
    median(t) AS median_s
FROM (SELECT season, round, driverid AS driver_driverid, {number("duration")} AS t FROM pit_stops)
JOIN {_first("race_results")} USING ({_ENTRY})
WHERE t IS NOT NULL AND constructor_constructorid IS NOT NULL GROUP BY ALL"""

PACE_FINISH_CORRELATION = f"""
SELECT season, session_type, count(*) AS pair_count,
    nullif(corr(pace_rank, target_finish_pos), 'NaN'::DOUBLE) AS correlation
FROM (
    SELECT *, rank() OVER (PARTITION BY season, round, session_type ORDER BY best_lap_s) AS pace_rank
    FROM (
        SELECT season, round, target_finish_pos, fp2_best_lap_s AS FP2, fp3_best_lap_s AS FP3, q_best_lap_s AS Q
        FROM ({TRAINING_TABLE}) WHERE target_finish_pos IS NOT NULL
    ) UNPIVOT (best_lap_s FOR session_type IN (FP2, FP3, Q)))
GROUP BY ALL"""

DRIVER_STRENGTH = f"""
WITH RECURSIVE classified AS (
    SELECT {_TEAM}, driver_driverid, {parse_integer("positiontext")} AS place
    FROM {_first("race_results")} WHERE driver_driverid IS NOT NULL),
meetings AS MATERIALIZED (
    SELECT a.driver_driverid, b.driver_driverid AS opponent, (a.place < b.place)::INTEGER AS won
    FROM classified a JOIN classified b USING ({_TEAM}) WHERE a.place != b.place),
steps AS (
    SELECT DISTINCT 0 AS step, driver_driverid, 1::DOUBLE AS strength FROM meetings
    UNION ALL
    SELECT own.step + 1, own.driver_driverid,
        (sum(won) + 1) / (2 / (own.strength + 1) + sum(1 / (own.strength + other.strength)))
    FROM meetings m JOIN steps own ON own.driver_driverid = m.driver_driverid
    JOIN steps other ON other.driver_driverid = m.opponent
    WHERE own.step < 20 GROUP BY own.step, own.driver_driverid, own.strength)
SELECT driver_driverid, count(*) AS duels, sum(won)::BIGINT AS wins, strength
FROM meetings JOIN steps USING (driver_driverid) WHERE step = 20 GROUP BY ALL"""

SPRINT_AND_RACE_PACE = f"""
WITH timings AS (
    SELECT season, round, timing.driverid AS driver_driverid, {number("lap")} AS lap_number,
        {seconds("timing.time_text")} AS duration, list_append(row_id, place) AS row_id
    FROM (
        SELECT *, unnest(timings) AS timing, generate_subscripts(timings, 1) AS place FROM ({ordered_table("laps")}))),
ratios AS (
    SELECT {_ENTRY}, duration / median(duration) OVER (PARTITION BY season, round, lap_number) AS ratio
    FROM {_first("timings", f"{_ENTRY}, lap_number")}
    WHERE driver_driverid IS NOT NULL AND lap_number IS NOT NULL AND duration > 0)
SELECT {_ENTRY}, {number("pos")} AS sprint_pos, {number("points")} AS sprint_points, coalesce(timed, 0) AS timed_laps,
    race_pace, lag(race_pace IGNORE NULLS) OVER (PARTITION BY driver_driverid ORDER BY season, round) AS race_pace_pre
FROM (SELECT DISTINCT {_ENTRY} FROM ({ordered_table("results")}))
LEFT JOIN {_first(f"({ordered_table('sprint')})")} USING ({_ENTRY})
LEFT JOIN (SELECT {_ENTRY}, count(*) AS timed, median(ratio) AS race_pace FROM ratios GROUP BY ALL) USING ({_ENTRY})
WHERE season IS NOT NULL AND round IS NOT NULL AND driver_driverid IS NOT NULL"""
