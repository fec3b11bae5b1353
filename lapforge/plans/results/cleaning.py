"""Parse the string columns of the stored results tables into numbers, dates, seconds and flags."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, create_map, explode, lit

from lapforge.functions.text import to_date, to_number, to_seconds
from lapforge.functions.values import flag, sum_or_zero
from lapforge.keys import DRIVER, ENTRY, RACE
from lapforge.operators.columns import stack_tables
from lapforge.operators.dedup import keep_first

# A status that contains one of these words (case-insensitive) means that the car did not finish.
DNF_PATTERN = "Retired|Accident|Disqualified|DNF"

PHASES = ["q1", "q2", "q3"]
PARSERS = {"number": to_number, "duration": to_seconds, "date": to_date}

# The string columns converted during cleaning, by table and parser.
CONVERSIONS = {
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
    "qualifying_results": {"number": ["pos"], "duration": PHASES},
    "pit_stops": {"number": ["lap", "duration"]},
    "driver_standings": {"number": ["pos", "points", "wins"]},
    "constructor_standings": {"number": ["pos", "points", "wins"]},
}
DURATION_COLUMNS = {
    "race_results": CONVERSIONS["race_results"]["duration"],
    "qualifying_results": PHASES,
    "pit_stops": ["duration"],
}


def with_numbers(df: DataFrame, table: str) -> DataFrame:
    """Return ``df`` with the numeric columns of ``table`` replaced by their parsed values."""
    return df.withColumns(
        {
            name: to_number(name)
            for name in CONVERSIONS[table]["number"]
            if name in df.columns
        }
    )


def deduplicate_entries(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per race and non-null driver, taking ``columns`` from the first row in source order."""
    entries = df.filter(col(DRIVER).isNotNull()).select(*ENTRY, "row_id", *columns)
    return keep_first(entries, ENTRY, ["row_id"]).drop("row_id")


def with_finish_flags(results: DataFrame, dnf_pattern: str = DNF_PATTERN) -> DataFrame:
    """Add 0/1 flags ``is_classified`` and ``is_dnf``. A cause-only status, such as ``Engine``, is not a DNF."""
    return results.withColumns(
        {
            "is_classified": flag(col("positiontext").rlike(r"\A[0-9]+\z")),
            "is_dnf": flag(col("status").rlike(f"(?i){dnf_pattern}")),
        }
    )


def clean_results(results: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Parse the numeric result columns and add the race date, durations in seconds and finish flags.

    ``finish_time_s`` is the race time for the winner but the gap to the winner for everyone else. With
    ``strict_dates``, a date that is present but invalid fails the job instead of becoming null.
    """
    typed = with_numbers(results, "race_results").withColumns(
        {
            "race_date": to_date("date_text", strict_dates),
            "fastest_lap_s": to_seconds("fastestlap_time_time"),
            "finish_time_s": to_seconds("time_time"),
        }
    )
    return with_finish_flags(typed)


def qualifying_values() -> list[Column]:
    """Return expressions for the numeric qualifying position and the three phase times in seconds."""
    times = (to_seconds(phase).alias(f"{phase}_s") for phase in PHASES)
    return [to_number("pos").alias("quali_position"), *times]


def clean_qualifying(qualifying: DataFrame) -> DataFrame:
    """Select the keys and ``qualifying_values`` of every qualifying row."""
    return qualifying.select("row_id", *ENTRY, *qualifying_values())


def pit_stop_summary(stops: DataFrame) -> DataFrame:
    """Aggregate pit stop count, total and mean duration and first pit lap per race and driver. Supports streaming.

    A duration formatted as ``m:ss`` is time spent in a suspended race: it counts as a stop but is excluded from the
    duration aggregates.
    """
    return (
        stops.filter("driverid IS NOT NULL")
        .select(*RACE, col("driverid").alias(DRIVER), "stop_no", "lap", "duration")
        .transform(with_numbers, "pit_stops")
        .groupBy(*ENTRY)
        .agg(
            count("stop_no").alias("pitstop_count"),
            sum_or_zero("duration").alias("pit_duration_total_s"),
            avg("duration").alias("pit_duration_mean_s"),
            F.min("lap").alias("first_pit_lap"),
        )
    )


def normalize_durations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot ``DURATION_COLUMNS`` to one row per non-null value, with its raw text and duration in seconds."""

    def unpivot_durations(name: str) -> DataFrame:
        raw_values = create_map(
            *(
                part
                for column in DURATION_COLUMNS[name]
                for part in (lit(column), column)
            )
        )
        return tables[name].select(
            "row_id", explode(raw_values).alias("column_name", "raw_text")
        )

    durations = stack_tables(
        {name: unpivot_durations(name) for name in DURATION_COLUMNS}
    ).filter("raw_text IS NOT NULL")
    return durations.withColumn("duration_s", to_seconds("raw_text"))
