"""Build flattened tables from the feed's current pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapforge.functions.text import to_date, to_integer, to_number
from lapforge.keys import RACE
from lapforge.operators.columns import flatten_structs, normalize_names
from lapforge.operators.dedup import keep_last
from lapforge.operators.joins import lookup
from lapforge.sources.feed import (
    DATASETS,
    REFERENCE_DATASETS,
    PER_ROUND_DATASETS,
    RECORD_ORDER,
    read_records,
)

RACE_FACTS = [
    name for name in PER_ROUND_DATASETS if DATASETS[name].table == "RaceTable"
]
STANDINGS = [name for name in PER_ROUND_DATASETS if name not in RACE_FACTS]

_DRIVER_COLUMNS = "driverid url givenname familyname dateofbirth nationality permanentnumber code".split()
CIRCUIT_CONTEXT = [
    "circuit.circuitId AS circuit_id",
    "circuit.circuitName AS circuit_name",
    "circuit.Location.locality AS circuit_location",
    "circuit.Location.country AS circuit_country",
]


def race_calendar(current_pages: DataFrame) -> DataFrame:
    """Return the race name and date for each season and round, keeping the last record of any duplicates."""
    records = read_records(current_pages, "calendar").select(
        "season",
        to_integer("record.round", "bigint").alias("round"),
        col("record.raceName").alias("racename"),
        col("record.date").alias("date_text"),
        *RECORD_ORDER,
    )
    races = keep_last(records.na.drop(subset=RACE), RACE, RECORD_ORDER)
    return races.drop(*RECORD_ORDER).withColumn("race_date", to_date("date_text"))


def feed_table(
    current_pages: DataFrame, dataset: str, calendar: DataFrame | None = None
) -> DataFrame:
    """Flatten a dataset to one row per record and one lowercase column per leaf field, without deduplicating.

    Reference datasets start with ``source_order``, and per-round datasets with season and round. Race facts also
    include the race name and date (from ``calendar`` if given, otherwise ``current_pages``) and the circuit.
    Laps keep their ``page_offset``, because a lap that spans two pages has two rows.
    """
    return _drop_record_order(
        ordered_feed_table(current_pages, dataset, calendar), dataset
    )


def sorted_feed_table(
    current_pages: DataFrame, dataset: str, calendar: DataFrame | None = None
) -> DataFrame:
    """Return ``feed_table`` sorted by race and then by source order, so that output files preserve that order."""
    sort_columns = (
        RECORD_ORDER if dataset in REFERENCE_DATASETS else [*RACE, *RECORD_ORDER]
    )
    return _drop_record_order(
        ordered_feed_table(current_pages, dataset, calendar).orderBy(*sort_columns),
        dataset,
    )


def ordered_feed_table(
    current_pages: DataFrame, dataset: str, calendar: DataFrame | None = None
) -> DataFrame:
    """Return ``feed_table`` with the ``RECORD_ORDER`` columns, which define the source order of the rows."""
    if dataset in REFERENCE_DATASETS:
        return _flatten_dataset(
            current_pages, dataset, ["page_offset + item_no AS source_order"]
        )
    if dataset in STANDINGS:
        return _flatten_dataset(current_pages, dataset, RACE)
    facts = _flatten_dataset(current_pages, dataset, [*RACE, *CIRCUIT_CONTEXT])
    races = (race_calendar(current_pages) if calendar is None else calendar).drop(
        "race_date"
    )
    return lookup(facts, races, RACE).selectExpr(
        *races.columns, *facts.drop(*RACE).columns
    )


def _drop_record_order(df: DataFrame, dataset: str) -> DataFrame:
    return df.drop(
        *(
            column
            for column in RECORD_ORDER
            if (dataset, column) != ("laps", "page_offset")
        )
    )


def _flatten_dataset(
    current_pages: DataFrame, dataset: str, context_exprs: list[str]
) -> DataFrame:
    records = read_records(current_pages, dataset).selectExpr(
        *context_exprs, *RECORD_ORDER, "record.*"
    )
    flat = normalize_names(flatten_structs(records))
    finalize = _FINALIZERS.get(dataset, _finalize_entries)
    return finalize(flat.toDF(*(column.lower() for column in flat.columns)))


def _finalize_entries(flat: DataFrame) -> DataFrame:
    return flat.withColumnsRenamed({"number": "car_number", "position": "pos"})


def _finalize_seasons(flat: DataFrame) -> DataFrame:
    return flat.withColumn("season", to_integer("season"))


def _finalize_drivers(flat: DataFrame) -> DataFrame:
    return flat.selectExpr("source_order", *RECORD_ORDER, *_DRIVER_COLUMNS).withColumns(
        {
            "dateofbirth": to_date("dateofbirth"),
            "permanentnumber": to_integer("permanentnumber"),
        }
    )


def _finalize_circuits(flat: DataFrame) -> DataFrame:
    return flat.withColumns(
        {name: to_number(name) for name in ("location_lat", "location_long")}
    )


def _finalize_pit_stops(flat: DataFrame) -> DataFrame:
    typed_df = flat.withColumn("stop", to_integer("stop"))
    return typed_df.withColumnsRenamed({"stop": "stop_no", "time": "time_of_day"})


def _finalize_laps(flat: DataFrame) -> DataFrame:
    timings = col("timings").cast(
        "array<struct<driverid: string, pos: string, time_text: string>>"
    )
    return flat.withColumn("timings", timings).withColumnRenamed("number", "lap")


def _finalize_driver_standings(flat: DataFrame) -> DataFrame:
    constructors_type = "array<struct<constructorid: string, url: string, name: string, nationality: string>>"
    return _finalize_entries(flat).withColumn(
        "constructors", col("constructors").cast(constructors_type)
    )


_FINALIZERS = {
    "seasons": _finalize_seasons,
    "drivers": _finalize_drivers,
    "circuits": _finalize_circuits,
    "pitstops": _finalize_pit_stops,
    "laps": _finalize_laps,
    "driverStandings": _finalize_driver_standings,
}
