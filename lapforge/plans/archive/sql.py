"""DuckDB statements of the archive queries, which the tests compare the jobs with."""

from lapforge.functions.sql import replace_nan_with_null
from lapforge.plans.results.sql import CLEAN_RESULTS

_ARCHIVE = replace_nan_with_null("constructor_results", "points")
_TYPES = {
    "row_id": "bigint",
    "race_id": "bigint",
    "constructor_key": "bigint",
    "driver_key": "bigint",
    "points": "double",
    "laps": "int",
    "position_order": "int",
}

FILL_NULLS = f"SELECT {', '.join(f'coalesce({name}, 0) AS {name}' for name in _TYPES)} FROM {_ARCHIVE}"
_FILLED = f"({FILL_NULLS})"

DROP_NULLS = f"SELECT * FROM {_ARCHIVE} WHERE COLUMNS(*) IS NOT NULL"

HEAD_ROWS = f"SELECT * FROM {_ARCHIVE} ORDER BY row_id LIMIT 5"

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, '{data_type}' AS data_type, count({name}) AS non_null_count,
        count(*) FILTER ({name} IS NULL) AS null_count FROM {_ARCHIVE}"""
    for name, data_type in _TYPES.items()
)

DESCRIBE_NUMERIC = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value,
        min(v) AS min_value, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
        quantile_cont(v, 0.75) AS q75, max(v) AS max_value
    FROM (SELECT {name}::DOUBLE AS v FROM {_ARCHIVE})"""
    for name in _TYPES
    if name != "row_id"
)

_DETAILS = """
LEFT JOIN (SELECT * RENAME (url AS url_x) FROM event_schedule) USING (race_id)
LEFT JOIN (SELECT * RENAME (url AS url_y) FROM drivers) USING (driver_key)"""
_EFFICIENCY = "points / nullif(laps, 0) AS constructor_efficiency"
_WINNER = "if(position_order = 1, 1, 0) AS is_winner"


def _running_points(order: str) -> str:
    running = f"sum(points) OVER (PARTITION BY constructor_key ORDER BY {order})"
    return f"if(points IS NULL, NULL, {running}) AS cumulative_points"


CONSTRUCTOR_ANALYSIS = f"SELECT *, {_EFFICIENCY}, {_WINNER}, {_running_points('row_id')} FROM {_FILLED} {_DETAILS}"

DIMENSION_ENRICH = f"SELECT * FROM {_ARCHIVE} {_DETAILS}"

POINTS_PER_LAP = f"SELECT *, {_EFFICIENCY} FROM {_ARCHIVE}"

WINNER_FLAG = f"SELECT *, {_WINNER} FROM {_ARCHIVE}"

CUMULATIVE_POINTS = f"""
SELECT row_id, constructor_key, points, {_running_points("row_id")}
FROM {_ARCHIVE} WHERE constructor_key IS NOT NULL"""

CUMULATIVE_POINTS_BY_DATE = f"""
SELECT row_id, constructor_key, event_date, points, {_running_points("event_date NULLS LAST, row_id")}
FROM {_ARCHIVE} LEFT JOIN event_schedule USING (race_id) WHERE constructor_key IS NOT NULL"""


def _histogram(rows: str, column: str) -> str:
    return f"""
    WITH observed AS (SELECT {column}::DOUBLE AS v FROM {rows} WHERE {column} IS NOT NULL),
    bins AS (
        SELECT unnest(range(1, 31))::INTEGER AS bin_no, lo - if(lo = hi, 0.5, 0) AS low,
            hi + if(lo = hi, 0.5, 0) AS high
        FROM (SELECT min(v) AS lo, max(v) AS hi FROM observed) WHERE lo IS NOT NULL)
    SELECT bin_no, low + (bin_no - 1) * (high - low) / 30 AS bin_low, low + bin_no * (high - low) / 30 AS bin_high,
        (SELECT count(*) FROM observed WHERE least(1 + floor(30 * (v - low) / (high - low)), 30) = bin_no)
            AS frequency
    FROM bins"""


def _density(rows: str, column: str) -> str:
    return f"""
    WITH observed AS (SELECT {column}::DOUBLE AS v FROM {rows} WHERE {column} IS NOT NULL),
    grid AS (
        SELECT *, lo + (point_no - 1) * (hi - lo) / 199 AS x
        FROM (
            SELECT *, unnest(range(1, 201))::INTEGER AS point_no
            FROM (
                SELECT min(v) AS lo, max(v) AS hi, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h
                FROM observed)
            WHERE lo < hi))
    SELECT point_no, x, if(d < 1e-12, 0, d) AS density, if(d < 1e-12, 0, d) * n * (hi - lo) / 30 AS scaled_count
    FROM (
        SELECT *, (SELECT avg(exp(-pow((x - v) / h, 2) / 2)) FROM observed) / sqrt(2 * pi()) / h AS d FROM grid)"""


def _value_counts(rows: str, key: str) -> str:
    return f"""
    SELECT {key}, count(*) AS frequency, row_number() OVER (ORDER BY count(*) DESC, {key}) AS place
    FROM {rows} WHERE {key} IS NOT NULL GROUP BY {key}"""


def _totals(rows: str, key: str) -> str:
    return f"SELECT {key}, coalesce(sum(points), 0) AS total_points FROM {rows} WHERE {key} IS NOT NULL GROUP BY ALL"


def _top_competitors(rows: str, key: str, k: int) -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY total_points DESC, {key}))::INTEGER AS place, *
    FROM ({_totals(rows, key)}) QUALIFY place <= {k}"""


def _trend(rows: str, key: str) -> str:
    return f"""
    SELECT {key}, place, season, coalesce(sum(points), 0) AS season_points
    FROM {rows} JOIN ({_top_competitors(rows, key, 5)}) USING ({key}) JOIN event_schedule USING (race_id) GROUP BY ALL"""


POINTS_HISTOGRAM = _histogram(_FILLED, "points")
HISTOGRAM = _histogram(_ARCHIVE, "laps")
POINTS_DENSITY = _density(_FILLED, "points")
DENSITY_CURVE = _density(_ARCHIVE, "laps")
CONSTRUCTOR_VALUE_COUNTS = _value_counts(_FILLED, "constructor_key")
VALUE_COUNTS = _value_counts(_ARCHIVE, "driver_key")
POINTS_TOTALS = _totals(_FILLED, "constructor_key")
TOP_CONSTRUCTORS = _top_competitors(_FILLED, "constructor_key", 10)
TOP_K_TOTALS = _top_competitors(_ARCHIVE, "driver_key", 10)
TOP_CONSTRUCTOR_TREND = _trend(_FILLED, "constructor_key")
TOP_K_TREND = _trend(_ARCHIVE, "driver_key")

SEASON_POINTS_TOTALS = f"""
SELECT season, constructor_key, sum(points) AS total_points
FROM {_FILLED} JOIN event_schedule USING (race_id) GROUP BY ALL"""

ALL_TIME_RESULTS = f"""
SELECT 'constructor_results' AS source_table, row_id, race_id, season, round, event_name AS racename,
    event_date AS race_date, driverid AS driver_driverid, constructor_key::VARCHAR AS constructor_constructorid,
    position_order::DOUBLE AS pos, position_order::VARCHAR AS positiontext, NULL::DOUBLE AS grid, points,
    laps::DOUBLE AS laps, NULL::VARCHAR AS status
FROM {_ARCHIVE} LEFT JOIN event_schedule USING (race_id) LEFT JOIN drivers USING (driver_key)
UNION ALL
SELECT 'race_results', row_id, NULL, season, round, racename, race_date, driver_driverid, constructor_constructorid,
    pos, positiontext, grid, points, laps, status
FROM ({CLEAN_RESULTS})"""
