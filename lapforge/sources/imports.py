"""Import CSV files from the feeds, the archive or this library's own exports as input tables."""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    regexp_replace,
    rint,
    struct,
    when,
)
from pyspark.sql.types import DateType, NumericType, StringType, StructField, StructType

from lapforge.functions.text import interval_text_to_seconds, to_date, to_number
from lapforge.functions.values import MICROS_PER_SECOND
from lapforge.keys import CAR, CONSTRUCTOR, ENTRY, RACE, SESSION
from lapforge.operators.columns import union_by_name
from lapforge.operators.ordered import OrderedScan, row_number
from lapforge.runtime import create_literal_df, materialize
from lapforge.sources.csv_files import require_columns, scan_csv_by_header
from lapforge.sources.csv_scans import FILE_ORDER, MISFIT, ORIGIN_SCHEMA
from lapforge.sources.schemas import SCHEMAS

# Alternative headers for each column in the feeds, the archive and the exports. Matching is case-insensitive.
HEADER_ALIASES = {
    "race_results": {"date_text": "date", "pos": "position"},
    "qualifying_results": {"date_text": "date", "pos": "position"},
    "pit_stops": {"date_text": "date", "stop_no": "stop"},
    "driver_standings": {"pos": "position"},
    "constructor_standings": {"pos": "position"},
    "constructor_results": {
        "row_id": "resultId",
        "race_id": "raceId",
        "constructor_key": "constructorId",
        "driver_key": "driverId",
        "position_order": "positionOrder",
    },
    "drivers": {
        "givenname": "forename",
        "familyname": "surname",
        "dateofbirth": "dob",
        "permanentnumber": "number",
    },
    "event_schedule": {
        "race_id": "raceId",
        "season": "year",
        "round": "RoundNumber",
        "event_name": "EventName name",
        "event_location": "Location",
        "event_country": "Country",
        "event_date": "EventDate date",
    },
    "session_laps": {
        "driver_code": "Driver driver_id",
        "driver_number": "DriverNumber",
        "lap_number": "LapNumber",
        "lap_time_us": "LapTime lap_time",
        "sector1_us": "Sector1Time sector1_time",
        "sector2_us": "Sector2Time sector2_time",
        "sector3_us": "Sector3Time sector3_time",
        "compound": "tyre_compound",
        "tyre_life": "TyreLife",
        "fresh_tyre": "FreshTyre",
        "pit_in_us": "PitInTime pit_in_time",
        "pit_out_us": "PitOutTime pit_out_time",
        "speed_i1": "SpeedI1 speed_trap_i1",
        "speed_i2": "SpeedI2 speed_trap_i2",
        "speed_fl": "SpeedFL speed_trap_fl",
        "speed_st": "SpeedST speed_trap_st",
        "track_status": "TrackStatus",
        "is_personal_best": "IsPersonalBest",
        "pos": "Position",
        "lap_start_us": "LapStartTime",
        "lap_end_us": "Time",
    },
    "car_samples": {
        "driver_number": "DriverNumber",
        "session_time_us": "SessionTime",
        "sampled_at": "Date",
        "n_gear": "nGear",
    },
    "weather_readings": {
        "time_us": "Time time_s",
        "air_temp": "AirTemp",
        "track_temp": "TrackTemp",
        "wind_speed": "WindSpeed",
    },
}

# The columns that must be present to import each table.
REQUIRED_COLUMNS = {
    "feed_pages": ["dataset", "payload"],
    "drivers": ["driverid"],
    "event_schedule": RACE,
    "race_results": [*ENTRY, CONSTRUCTOR, "pos"],
    "qualifying_results": [*ENTRY, "pos"],
    "pit_stops": [*RACE, "driverid", "stop_no", "lap", "duration"],
    "driver_standings": [*ENTRY, "pos", "points", "wins"],
    "constructor_standings": [*RACE, CONSTRUCTOR, "pos", "points"],
    "session_laps": ["driver_code", "lap_number", "lap_time_us"],
    "car_samples": [*CAR, "session_time_us"],
    "weather_readings": [*SESSION, "time_us"],
    "constructor_results": ["race_id", "constructor_key", "points"],
}

_DEFAULTS = {
    "is_testing": "false",
    "received_at": "convert_timezone('UTC', origin.modified)",
}
_DEFECT_SCHEMA = f"defect string, column string, text string, {ORIGIN_SCHEMA}"
_SEQUENCE_ID_COLUMNS = ("row_id", "page_id")
_KEY_ID_COLUMNS = ("driver_key", "race_id")


def import_table(
    spark: SparkSession,
    path: str | list[str],
    table: str,
    required: Iterable[str] = (),
    strict_dates: bool = False,
    id_offset: int = 0,
) -> DataFrame:
    """Import an input table with ``read_with_origin`` and generate missing IDs. Existing IDs are never changed.

    If no row has an ID, rows are numbered from ``id_offset + 1``, ordered by ``source_order``, file name and line. If
    only some IDs are missing, ``row_id`` and ``page_id`` continue from the current maximum, while missing race and
    driver IDs stay null.
    """
    df = materialize(read_with_origin(spark, path, table, required, strict_dates))
    id_column = df.columns[0]
    if id_column in _SEQUENCE_ID_COLUMNS + _KEY_ID_COLUMNS:
        is_id_null = col(id_column).isNull()
        max_id, null_count = df.agg(F.max(id_column), count_if(is_id_null)).first()
        if null_count and (max_id is None or id_column in _SEQUENCE_ID_COLUMNS):
            ordered_scan = OrderedScan.fit(
                df.filter(is_id_null), [], ["source_order", *FILE_ORDER]
            )
            numbered_df = ordered_scan.apply(
                df.filter(is_id_null), **{id_column: row_number()}
            )
            new_id = col(id_column) + (id_offset if max_id is None else max_id)
            df = df.filter(~is_id_null).unionByName(
                numbered_df.withColumn(id_column, new_id)
            )
    return df.drop("source_order", "origin")


def read_with_origin(
    spark: SparkSession,
    path: str | list[str],
    table: str,
    required: Iterable[str] = (),
    strict_dates: bool = False,
) -> DataFrame:
    """Read the CSV files under ``path`` with the declared schema of ``table``, plus ``source_order`` and ``origin``.

    Columns are matched by name or through ``HEADER_ALIASES``. Under an alias, times are seconds or durations such as
    ``0 days 00:01:29.374``. Unparseable values become null. A lap's arrival time defaults to the file modification
    time. Raises an error if a column in the table's ``REQUIRED_COLUMNS`` or in ``required`` is missing from every file.
    With ``strict_dates``, a date that is present but invalid fails the job that reads it.
    """
    schema = _build_import_schema(table)
    parsed_dfs = []
    for raw_df, header_map in _scan_with_header_mapping(spark, path, table):
        columns = (
            _parse_field(schema[name], header, strict_dates)
            for name, header in header_map.items()
        )
        parsed_dfs.append(raw_df.select(*columns, "origin"))
    require_columns(
        path, [df.columns for df in parsed_dfs], [*REQUIRED_COLUMNS[table], *required]
    )
    df = union_by_name(
        [
            create_literal_df(
                spark, StructType([*schema, *StructType.fromDDL(ORIGIN_SCHEMA)])
            ),
            *parsed_dfs,
        ]
    )
    defaults = {
        name: coalesce(name, expr(default))
        for name, default in _DEFAULTS.items()
        if name in schema.names
    }
    return df.withColumns(defaults)


def find_import_defects(
    spark: SparkSession, path: str | list[str], table: str
) -> DataFrame:
    """Return each ``defect`` that an import would silently ignore, with its ``column``, ``text`` and ``origin``.

    ``field_count`` marks a record with more or fewer fields than its header, caused for example by an unquoted comma
    or a truncated file. Its ``column`` is null and its ``text`` is the full record. ``unreadable`` marks a non-blank
    value that parses to null. The files are scanned as for the import, and finding defects adds no shuffle.
    """
    schema = _build_import_schema(table)
    defect_dfs = []

    def build_defect(kind: str, name: str | None, text: Column) -> Column:
        return struct(
            lit(kind).alias("defect"),
            lit(name).cast("string").alias("column"),
            text.alias("text"),
        )

    for raw_df, header_map in _scan_with_header_mapping(
        spark, path, table, with_misfits=True
    ):
        defects = [build_defect("field_count", None, col(MISFIT))]
        for name, header in header_map.items():
            is_unparseable = _parse_field(
                schema[name], header, strict_dates=False
            ).isNull() & col(header).rlike(r"\S")
            defects.append(
                build_defect("unreadable", name, when(is_unparseable, col(header)))
            )
        defect_dfs.append(
            raw_df.select(inline(array(*defects)), "origin").filter("text IS NOT NULL")
        )
    return union_by_name([create_literal_df(spark, _DEFECT_SCHEMA), *defect_dfs])


def _build_import_schema(table: str) -> StructType:
    return StructType.fromDDL(f"{SCHEMAS[table]}, source_order bigint")


def _scan_with_header_mapping(
    spark: SparkSession, path: str | list[str], table: str, with_misfits: bool = False
) -> Iterator[tuple[DataFrame, dict[str, str]]]:
    """Yield each group of files as a DataFrame of strings, with a mapping from ``table`` columns to its headers."""
    candidates = {
        name: [name, *HEADER_ALIASES.get(table, {}).get(name, "").lower().split()]
        for name in _build_import_schema(table).names
    }
    raw_schema = StructType(
        [
            StructField(header, StringType())
            for header in sorted({"driverref"}.union(*candidates.values()))
        ]
    )
    for raw_df in scan_csv_by_header(spark, path, raw_schema, with_misfits):
        header_map = {
            name: header
            for name, headers in candidates.items()
            for header in reversed(headers)
            if header in raw_df.columns
        }
        if table == "drivers" and "driverref" in raw_df.columns:
            # In the archive, driverRef is the slug and driverId is the numeric key.
            key_map = (
                {"driver_key": header_map["driverid"]}
                if "driverid" in header_map
                else {}
            )
            header_map = key_map | header_map | {"driverid": "driverref"}
        yield raw_df, header_map


def _parse_field(field: StructField, header: str, strict_dates: bool) -> Column:
    if strict_dates and field.dataType == DateType():
        value = to_date(header, strict=True)
    elif header != field.name and field.name.endswith("_us"):
        value = rint(interval_text_to_seconds(header) * MICROS_PER_SECOND)
    elif field.dataType.simpleString() == "double":
        value = to_number(header)
    elif isinstance(field.dataType, NumericType):
        # Integer columns that contain nulls are often exported as floats, such as 3.0.
        value = regexp_replace(header, r"\.0*\z", "")
    else:
        value = col(header)
    return value.try_cast(field.dataType).alias(field.name)
