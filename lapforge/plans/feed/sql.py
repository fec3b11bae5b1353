"""DuckDB statements of the feed queries, which the tests compare the jobs with."""

from lapforge.functions.sql import date, parse_integer, number

_IS_OBJECT = (
    "CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END"
)
_NEWEST_FIRST = "PARTITION BY dataset, season, round, page_offset ORDER BY fetched_at DESC, page_id DESC"

CURRENT_PAGES = f"""
SELECT * FROM feed_pages WHERE http_status = 200 AND {_IS_OBJECT}
QUALIFY row_number() OVER ({_NEWEST_FIRST}) = 1"""

_LISTS = {
    "seasons": ("SeasonTable.Seasons", None),
    "drivers": ("DriverTable.Drivers", None),
    "constructors": ("ConstructorTable.Constructors", None),
    "circuits": ("CircuitTable.Circuits", None),
    "calendar": ("RaceTable.Races", None),
    "results": ("RaceTable.Races", "Results"),
    "qualifying": ("RaceTable.Races", "QualifyingResults"),
    "sprint": ("RaceTable.Races", "SprintResults"),
    "pitstops": ("RaceTable.Races", "PitStops"),
    "laps": ("RaceTable.Races", "Laps"),
    "driverStandings": ("StandingsTable.StandingsLists", "DriverStandings"),
    "constructorStandings": ("StandingsTable.StandingsLists", "ConstructorStandings"),
}
_PER_ROUND = tuple(name for name, (_, inner) in _LISTS.items() if inner)


def records(dataset: str) -> str:
    """A subquery with one row per record ``r`` of a dataset, its ``parent`` element and its ``item_no``."""
    outer, inner = _LISTS[dataset]
    children = f"json_extract(parent, '$.{inner}[*]')" if inner else "[parent]"
    return f"""(
        SELECT *, (row_number() OVER (PARTITION BY page_id ORDER BY parent_no, child_no) - 1)::INTEGER AS item_no
        FROM (
            SELECT *, unnest({children}) AS r, generate_subscripts({children}, 1) AS child_no
            FROM (
                SELECT dataset, season, round, page_offset, page_id,
                    unnest(json_extract(payload, '$.MRData.{outer}[*]')) AS parent,
                    generate_subscripts(json_extract(payload, '$.MRData.{outer}[*]'), 1) AS parent_no
                FROM ({CURRENT_PAGES}) WHERE dataset = '{dataset}')))"""


def _extract_leaf(path: str, node: str = "r") -> str:
    return f"json_extract_string({node}, '$.{path}')"


def _select_leaves(
    keys: str, parent: str = "", prefix: str = "", case=str.lower
) -> str:
    return ", ".join(
        f"""{_extract_leaf(parent + key)} AS "{case(prefix + key.replace('.', '_'))}" """
        for key in keys.split()
    )


_DRIVER_KEYS = (
    "driverId permanentNumber code url givenName familyName dateOfBirth nationality"
)
_CONSTRUCTOR_KEYS = "constructorId url name nationality"
_DRIVER = _select_leaves(_DRIVER_KEYS, "Driver.", "driver_")
_CONSTRUCTOR = _select_leaves(_CONSTRUCTOR_KEYS, "Constructor.", "constructor_")
_SOURCE_ORDER = "page_offset + item_no AS source_order"

DIM_SEASONS = f"""
SELECT {_SOURCE_ORDER}, {parse_integer(_extract_leaf("season"))} AS season, {_select_leaves("url")} FROM {records("seasons")}"""

ORDERED_DRIVERS = f"""
SELECT {_SOURCE_ORDER}, {_select_leaves("driverId url givenName familyName")}, {date(_extract_leaf("dateOfBirth"))} AS dateofbirth,
    {_select_leaves("nationality")}, {parse_integer(_extract_leaf("permanentNumber"))} AS permanentnumber, {_select_leaves("code")},
    [page_offset, page_id, item_no] AS driver_key
FROM {records("drivers")}"""

DIM_DRIVERS = f"SELECT * EXCLUDE (driver_key) FROM ({ORDERED_DRIVERS})"

DIM_CONSTRUCTORS = f"SELECT {_SOURCE_ORDER}, {_select_leaves(_CONSTRUCTOR_KEYS)} FROM {records('constructors')}"

DIM_CIRCUITS = f"""
SELECT {_SOURCE_ORDER}, {_select_leaves("circuitId url circuitName")},
    {number(_extract_leaf("Location.lat"))} AS location_lat, {number(_extract_leaf("Location.long"))} AS location_long,
    {_select_leaves("Location.locality Location.country")}
FROM {records("circuits")}"""

RACE_CALENDAR = f"""
SELECT season, listed AS round, {_select_leaves("raceName")}, {_extract_leaf("date")} AS date_text, {date(_extract_leaf("date"))} AS race_date
FROM (SELECT *, {parse_integer(_extract_leaf("round"), 18, "BIGINT")} AS listed FROM {records("calendar")})
WHERE season IS NOT NULL AND listed IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, listed ORDER BY page_offset DESC, page_id DESC, item_no DESC) = 1"""

_ENTRY = f"{_extract_leaf('number')} AS car_number, {_extract_leaf('position')} AS pos"
_RESULT = f"""{_ENTRY}, {_select_leaves("positionText points grid laps status")}, {_DRIVER}, {_CONSTRUCTOR},
    {_select_leaves("Time.millis Time.time FastestLap.rank FastestLap.lap FastestLap.Time.time")},
    {_select_leaves("units speed", "FastestLap.AverageSpeed.", "fastestlap_avgspeed_")}"""
_STANDING = (
    f"{_extract_leaf('position')} AS pos, {_select_leaves('positionText points wins')}"
)


def _list_of_structs(key: str, **fields: str) -> str:
    struct = ", ".join(
        f"'{name}': {_extract_leaf(source, 'e')}" for name, source in fields.items()
    )
    return f"""CASE WHEN json_type(r, '$.{key}') = 'ARRAY'
        THEN [{{{struct}}} FOR e IN json_extract(r, '$.{key}[*]')] END AS {key.lower()}"""


_TIMINGS = _list_of_structs(
    "Timings", driverid="driverId", pos="position", time_text="time"
)
_TEAMS = _list_of_structs(
    "Constructors", **{key.lower(): key for key in _CONSTRUCTOR_KEYS.split()}
)
_COLUMNS = {
    "results": _RESULT,
    "sprint": _RESULT,
    "qualifying": f"{_ENTRY}, {_DRIVER}, {_CONSTRUCTOR}, {_select_leaves('Q1 Q2 Q3')}",
    "pitstops": f"""{_select_leaves("driverId")}, {parse_integer(_extract_leaf("stop"))} AS stop_no, {_select_leaves("lap")},
        {_extract_leaf("time")} AS time_of_day, {_select_leaves("duration")}""",
    "laps": f"page_offset, {_extract_leaf('number')} AS lap, {_TIMINGS}",
    "driverStandings": f"{_STANDING}, {_DRIVER}, {_TEAMS}",
    "constructorStandings": f"{_STANDING}, {_CONSTRUCTOR}",
}
_RACE_CONTEXT = f"""racename, date_text,
    {_extract_leaf("Circuit.circuitId", "parent")} AS circuit_id, {_extract_leaf("Circuit.circuitName", "parent")} AS circuit_name,
    {_extract_leaf("Circuit.Location.locality", "parent")} AS circuit_location,
    {_extract_leaf("Circuit.Location.country", "parent")} AS circuit_country"""


def ordered_table(dataset: str) -> str:
    """The flat table of a per-round dataset, with a ``row_id`` that sorts in the order of delivery."""
    columns = f"{_COLUMNS[dataset]}, [page_offset, page_id, item_no] AS row_id"
    if dataset.endswith("Standings"):
        return f"SELECT season, round, {columns} FROM {records(dataset)}"
    return f"""SELECT season, round, {_RACE_CONTEXT}, {columns}
        FROM {records(dataset)} LEFT JOIN ({RACE_CALENDAR}) USING (season, round)"""


def _table(dataset: str) -> str:
    return f"SELECT * EXCLUDE (row_id) FROM ({ordered_table(dataset)})"


def _union_datasets(*datasets: str) -> str:
    return " UNION ALL BY NAME ".join(
        f"SELECT '{name}' AS dataset, * FROM ({_table(name)})" for name in datasets
    )


FEED_RESULTS = _table("results")
FEED_SPRINT = _table("sprint")
FEED_QUALIFYING = _table("qualifying")
FEED_PIT_STOPS = _table("pitstops")
FEED_LAPS = _table("laps")
FEED_DRIVER_STANDINGS = _table("driverStandings")
FEED_CONSTRUCTOR_STANDINGS = _table("constructorStandings")
RACE_FACTS_UNNEST = _union_datasets(
    "results", "qualifying", "sprint", "pitstops", "laps"
)
STANDINGS_UNNEST = _union_datasets("driverStandings", "constructorStandings")

FLATTEN_STRUCTS = f"""
SELECT season, page_id, item_no, {_select_leaves("round raceName date time", case=str)},
    {_select_leaves("circuitId url circuitName", "Circuit.", "Circuit_", str)},
    {_select_leaves("lat long locality country", "Circuit.Location.", "Circuit_Location_", str)}
FROM {records("calendar")}"""

NORMALIZE_NAMES = f"""
SELECT season, round, {_select_leaves("number position positionText points grid laps status", case=str)},
    {_select_leaves(_DRIVER_KEYS, "Driver.", "driver_", str)},
    {_select_leaves(_CONSTRUCTOR_KEYS, "Constructor.", "constructor_", str)},
    {_select_leaves("millis time", "Time.", "time_", str)}, {_select_leaves("rank lap", "FastestLap.", "FastestLap_", str)},
    {_select_leaves("time", "FastestLap.Time.", "FastestLap_time_", str)},
    {_select_leaves("units speed", "FastestLap.AverageSpeed.", "FastestLap_avgSpeed_", str)}
FROM {records("results")}"""

_LISTING_KEYS = {
    "seasons": "season url",
    "drivers": _DRIVER_KEYS,
    "constructors": _CONSTRUCTOR_KEYS,
    "circuits": "circuitId url circuitName Location.lat Location.long Location.locality Location.country",
}

JSON_PAGES_SCAN = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS dataset, page_offset, page_id, item_no, {_select_leaves(keys, case=str)} FROM {records(name)}"
    for name, keys in _LISTING_KEYS.items()
)


def _paging_field(key: str) -> str:
    return parse_integer(_extract_leaf(f"MRData.{key}", "payload"), 18, "BIGINT")


JSON_PATH_EXTRACT = f"""
SELECT page_id, dataset, season, round, page_offset,
    {_paging_field("limit")} AS stated_limit, {_paging_field("offset")} AS stated_offset, {_paging_field("total")} AS stated_total
FROM ({CURRENT_PAGES}) WHERE dataset IN {tuple(_LISTS)}"""

ALL_RECORDS = " UNION ALL ".join(f"SELECT * FROM {records(name)}" for name in _LISTS)

INGEST_RESULTS_FEED = f"""
SELECT table_name, count(dataset) AS row_count, count(dataset) > 0 AS written
FROM unnest(['Seasons', 'Drivers', 'Constructors', 'Circuits', 'Results', 'Qualifying', 'Sprint', 'PitStops',
    'Laps', 'DriverStandings', 'ConstructorStandings']) AS saved(table_name)
LEFT JOIN (
    SELECT dataset FROM ({ALL_RECORDS}) WHERE dataset NOT IN {_PER_ROUND} OR season = 2024
) ON lower(dataset) = lower(table_name)
GROUP BY table_name"""

SEASON_RANGE_SCAN = f"""
SELECT dataset, season, count(DISTINCT round) AS round_count, count(DISTINCT page_id) AS page_count,
    count(*) AS row_count
FROM ({ALL_RECORDS}) WHERE dataset IN {_PER_ROUND} AND season BETWEEN 2020 AND 2024 GROUP BY ALL"""

FEED_QUARANTINE = f"""
SELECT *, NOT bool_or(verdict = 'current') OVER (PARTITION BY dataset, season, round, page_offset) AS needs_refetch
FROM (
    SELECT page_id, dataset, season, round, page_offset,
        CASE WHEN http_status IS NULL THEN 'no_response'
             WHEN http_status != 200 THEN 'http_error'
             WHEN NOT {_IS_OBJECT} THEN 'bad_json'
             WHEN page_id IN (SELECT page_id FROM ({CURRENT_PAGES})) THEN 'current'
             ELSE 'superseded' END AS verdict
    FROM feed_pages)"""

FEED_PAGING_AUDIT = f"""
SELECT *, coalesce(landed >= announced, false) AS is_complete
FROM (
    SELECT dataset, season, round, count(is_current) AS page_count, max(total) AS announced,
        coalesce(sum(held), 0)::BIGINT AS landed
    FROM feed_pages
    LEFT JOIN (SELECT page_id, true AS is_current, {_paging_field("total")} AS total FROM ({CURRENT_PAGES})) USING (page_id)
    LEFT JOIN (
        SELECT page_id, sum(if(dataset = 'laps', len(json_extract(r, '$.Timings[*]')), 1)) AS held
        FROM ({ALL_RECORDS}) GROUP BY page_id) USING (page_id)
    WHERE dataset IN {_PER_ROUND} AND season IS NOT NULL AND round IS NOT NULL
    GROUP BY ALL)"""


def _normalize_name(path: str) -> str:
    lower_cased = {
        name: name.lower() for name in ("Driver_", "Constructor_", "Circuit_", "Time_")
    }
    for old, new in {".": "_", **lower_cased, "AverageSpeed_": "avgSpeed_"}.items():
        path = f"replace({path}, '{old}', '{new}')"
    return path


_LEAVES = f"""
WITH RECURSIVE records AS MATERIALIZED (SELECT dataset, page_id, item_no, r FROM ({ALL_RECORDS})),
nodes AS (
    SELECT dataset, page_id, item_no, NULL::VARCHAR AS leaf, r AS node FROM records
    UNION ALL
    SELECT dataset, page_id, item_no, concat_ws('.', leaf, child.key), child.value
    FROM nodes, json_each(node) AS child WHERE json_type(node) = 'OBJECT'),
leaves AS (
    SELECT *, {_normalize_name("leaf")} AS column_name FROM nodes
    WHERE leaf IS NOT NULL AND json_type(node) NOT IN ('OBJECT', 'NULL'))"""

FEED_COLUMN_CENSUS = f"""{_LEAVES}
SELECT dataset, column_name, count(DISTINCT (page_id, item_no)) AS filled_count, record_count
FROM leaves JOIN (SELECT dataset, count(*) AS record_count FROM records GROUP BY dataset) USING (dataset)
GROUP BY ALL"""

FEED_FULL_TABLES = f"""{_LEAVES}
SELECT page_id, dataset, season, round, item_no AS record_no, column_name,
    if(json_type(node) = 'ARRAY', NULL, node ->> '$') AS value_text,
    if(json_type(node) = 'ARRAY', json_array_length(node), NULL)::INTEGER AS list_length
FROM leaves JOIN feed_pages USING (page_id, dataset) WHERE dataset != 'calendar'
QUALIFY row_number() OVER (PARTITION BY page_id, item_no, column_name ORDER BY leaf) = 1"""

_RESULT_COLUMNS = """season, round, racename, date_text, circuit_id, circuit_name, circuit_location,
    circuit_country, driver_driverid, constructor_constructorid, pos, positiontext, grid, points, laps, status,
    time_millis, time_time, fastestlap_rank, fastestlap_lap, fastestlap_time_time"""
_FIRST_RESULTS = f"""
SELECT {_RESULT_COLUMNS} FROM {{}} WHERE season IS NOT NULL AND round IS NOT NULL AND driver_driverid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, round, driver_driverid ORDER BY row_id) = 1"""

RESULTS_UPSERT = f"""
WITH old AS ({_FIRST_RESULTS.format("race_results")}),
new AS ({_FIRST_RESULTS.format(f"({ordered_table('results')})")})
SELECT *, 'kept' AS merge_action FROM old ANTI JOIN new USING (season, round, driver_driverid)
UNION ALL SELECT *, 'inserted' FROM new ANTI JOIN old USING (season, round, driver_driverid)
UNION ALL SELECT *, 'replaced' FROM new SEMI JOIN old USING (season, round, driver_driverid)"""

DRIVERS_UPSERT = f"""
WITH old AS (
    SELECT * EXCLUDE (driver_key) FROM drivers
    QUALIFY row_number() OVER (PARTITION BY driverid ORDER BY driver_key DESC) = 1),
new AS (
    SELECT * EXCLUDE (source_order, driver_key) FROM ({ORDERED_DRIVERS}) WHERE driverid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY driverid ORDER BY source_order DESC, driver_key[2] DESC) = 1)
SELECT *, 'kept' AS merge_action FROM old ANTI JOIN new USING (driverid)
UNION ALL SELECT *, 'inserted' FROM new ANTI JOIN old USING (driverid)
UNION ALL SELECT *, 'unchanged' FROM (FROM new INTERSECT FROM old)
UNION ALL SELECT *, 'updated' FROM (FROM new EXCEPT FROM old) SEMI JOIN old USING (driverid)"""
