"""Response schemas, page deduplication and record extraction for the results feed.

A *request* is identified by dataset, season, round and page offset, and may have been fetched multiple times. Its
*current page* is the latest response with status 200 and a well-formed JSON object as its payload.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    flatten,
    from_json,
    lit,
    posexplode,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from lapforge.functions.json_text import is_json_object
from lapforge.operators.dedup import keep_last
from lapforge.operators.json_leaves import parse_documents

REQUEST_KEY = ["dataset", "season", "round", "page_offset"]
FETCH_ORDER = ["fetched_at", "page_id"]
PAGE_COLUMNS = ["season", "round", "page_offset", "page_id"]
RECORD_ORDER = ["page_offset", "page_id", "item_no"]

_TEXT = StringType()


def _build_struct(*leaf_names: str, **nested_fields: DataType) -> StructType:
    """Build the schema of a JSON object. The feed encodes all leaves as strings, so they are read as such and cast later."""
    fields = dict.fromkeys(leaf_names, _TEXT) | nested_fields
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Schemas of the feed's records.
_DRIVER_SCHEMA = _build_struct(
    "driverId",
    "permanentNumber",
    "code",
    "url",
    "givenName",
    "familyName",
    "dateOfBirth",
    "nationality",
)
_CONSTRUCTOR_SCHEMA = _build_struct("constructorId", "url", "name", "nationality")
_CIRCUIT_SCHEMA = _build_struct(
    "circuitId",
    "url",
    "circuitName",
    Location=_build_struct("lat", "long", "locality", "country"),
)
_RACE_SCHEMA = _build_struct(
    "round", "raceName", "date", "time", Circuit=_CIRCUIT_SCHEMA
)
_FASTEST_LAP_SCHEMA = _build_struct(
    "rank",
    "lap",
    Time=_build_struct("time"),
    AverageSpeed=_build_struct("units", "speed"),
)
_RESULT_SCHEMA = _build_struct(
    *("number", "position", "positionText", "points", "grid", "laps", "status"),
    Driver=_DRIVER_SCHEMA,
    Constructor=_CONSTRUCTOR_SCHEMA,
    Time=_build_struct("millis", "time"),
    FastestLap=_FASTEST_LAP_SCHEMA,
)
_QUALIFYING_SCHEMA = _build_struct(
    "number",
    "position",
    Driver=_DRIVER_SCHEMA,
    Constructor=_CONSTRUCTOR_SCHEMA,
    Q1=_TEXT,
    Q2=_TEXT,
    Q3=_TEXT,
)
_PIT_STOP_SCHEMA = _build_struct("driverId", "stop", "lap", "time", "duration")
_LAP_SCHEMA = _build_struct(
    "number", Timings=ArrayType(_build_struct("driverId", "position", "time"))
)
_STANDING_FIELDS = ("position", "positionText", "points", "wins")
_DRIVER_STANDING_SCHEMA = _build_struct(
    *_STANDING_FIELDS,
    Driver=_DRIVER_SCHEMA,
    Constructors=ArrayType(_CONSTRUCTOR_SCHEMA),
)
_CONSTRUCTOR_STANDING_SCHEMA = _build_struct(
    *_STANDING_FIELDS, Constructor=_CONSTRUCTOR_SCHEMA
)


@dataclass(frozen=True)
class DatasetSpec:
    """A dataset's record schema and JSON path: ``MRData.<table>.<outer>[]``, optionally followed by ``<inner>[]``."""

    table: str
    outer: str
    inner: str | None
    record: StructType

    @property
    def schema(self) -> StructType:
        """The declared schema of a response."""
        element_schema = (
            _build_struct(
                Circuit=_CIRCUIT_SCHEMA, **{self.inner: ArrayType(self.record)}
            )
            if self.inner
            else self.record
        )
        return _build_struct(
            MRData=_build_struct(
                "total",
                **{
                    self.table: _build_struct(**{self.outer: ArrayType(element_schema)})
                },
            )
        )

    def outer_list(self, response: Column) -> Column:
        """Return the outer array of a parsed response."""
        return response["MRData"][self.table][self.outer]

    def records(self, response: Column) -> Column:
        """Return all records of a parsed response as one array in page order, or null if the outer array is missing."""
        outer_array = self.outer_list(response)
        return (
            flatten(array_compact(outer_array[self.inner]))
            if self.inner
            else outer_array
        )


DATASETS = {
    "seasons": DatasetSpec(
        "SeasonTable", "Seasons", None, _build_struct("season", "url")
    ),
    "drivers": DatasetSpec("DriverTable", "Drivers", None, _DRIVER_SCHEMA),
    "constructors": DatasetSpec(
        "ConstructorTable", "Constructors", None, _CONSTRUCTOR_SCHEMA
    ),
    "circuits": DatasetSpec("CircuitTable", "Circuits", None, _CIRCUIT_SCHEMA),
    "calendar": DatasetSpec("RaceTable", "Races", None, _RACE_SCHEMA),
    "results": DatasetSpec("RaceTable", "Races", "Results", _RESULT_SCHEMA),
    "qualifying": DatasetSpec(
        "RaceTable", "Races", "QualifyingResults", _QUALIFYING_SCHEMA
    ),
    "sprint": DatasetSpec("RaceTable", "Races", "SprintResults", _RESULT_SCHEMA),
    "pitstops": DatasetSpec("RaceTable", "Races", "PitStops", _PIT_STOP_SCHEMA),
    "laps": DatasetSpec("RaceTable", "Races", "Laps", _LAP_SCHEMA),
    "driverStandings": DatasetSpec(
        "StandingsTable", "StandingsLists", "DriverStandings", _DRIVER_STANDING_SCHEMA
    ),
    "constructorStandings": DatasetSpec(
        "StandingsTable",
        "StandingsLists",
        "ConstructorStandings",
        _CONSTRUCTOR_STANDING_SCHEMA,
    ),
}
REFERENCE_DATASETS = ["seasons", "drivers", "constructors", "circuits"]
PER_ROUND_DATASETS = [name for name, spec in DATASETS.items() if spec.inner]


def get_failure_reason() -> Column:
    """Return the reason a raw response is invalid, or null if it is valid."""
    status = col("http_status")
    return (
        when(status.isNull(), "no_response")
        .when(status != 200, "http_error")
        .when(~is_json_object("payload"), "bad_json")
    )


def get_current_pages(
    pages: DataFrame, datasets: Iterable[str] = DATASETS
) -> DataFrame:
    """Return the latest valid page for each request of the given datasets.

    Downstream filters on the request key are pushed down to the scan.
    """
    successful_pages = pages.filter(col("dataset").isin(*datasets)).filter(
        "http_status = 200"
    )
    return keep_last(
        successful_pages.filter(is_json_object("payload")).drop("http_status"),
        REQUEST_KEY,
        FETCH_ORDER,
    )


def parse_pages(current_pages: DataFrame, dataset_name: str) -> DataFrame:
    """Parse the payloads of one dataset's current pages into a ``response`` column."""
    response = from_json("payload", DATASETS[dataset_name].schema)
    return current_pages.filter(col("dataset") == dataset_name).select(
        *PAGE_COLUMNS, response.alias("response")
    )


def unnest_records(responses: DataFrame, dataset_name: str) -> DataFrame:
    """Explode responses into one row per record: page columns, ``item_no`` (0-based index in the page) and ``record``.

    Records of a per-round dataset also get the ``circuit`` of their parent race.
    """
    spec = DATASETS[dataset_name]
    outer_array = spec.outer_list(col("response"))
    if not spec.inner:
        return responses.select(
            *PAGE_COLUMNS, posexplode(outer_array).alias("item_no", "record")
        )

    def with_circuit(parent: Column) -> Column:
        return transform(
            parent[spec.inner],
            lambda record: struct(
                record.alias("record"), parent["Circuit"].alias("circuit")
            ),
        )

    items = flatten(array_compact(transform(outer_array, with_circuit)))
    return responses.select(
        *PAGE_COLUMNS, posexplode(items).alias("item_no", "item")
    ).selectExpr(*PAGE_COLUMNS, "item_no", "item.*")


def read_records(current_pages: DataFrame, dataset_name: str) -> DataFrame:
    """Read one dataset's records from the current pages."""
    return unnest_records(parse_pages(current_pages, dataset_name), dataset_name)


def read_variant_records(
    current_pages: DataFrame, datasets: Iterable[str] = DATASETS
) -> DataFrame:
    """Read multiple datasets like ``read_records``, with each ``record`` as a variant that preserves undeclared fields."""

    def get_variant_array(parent: Column, path: str) -> Column:
        return try_variant_get(parent, f"$.{path}", "array<variant>")

    def build_items(parent: Column, path: str, circuit: Column) -> Column:
        return transform(
            get_variant_array(parent, path),
            lambda record: struct(record.alias("record"), circuit.alias("circuit")),
        )

    def extract_page_items(dataset_name: str) -> Column:
        spec = DATASETS[dataset_name]
        response = col("payload")
        path = f"MRData.{spec.table}.{spec.outer}"
        if not spec.inner:
            return build_items(response, path, lit(None).cast(_CIRCUIT_SCHEMA))
        items_per_race = transform(
            get_variant_array(response, path),
            lambda race: build_items(
                race,
                spec.inner,
                try_variant_get(race, "$.Circuit", _CIRCUIT_SCHEMA.simpleString()),
            ),
        )
        return flatten(array_compact(items_per_race))

    dataset_names = list(datasets)
    page_items = coalesce(
        *(
            when(col("dataset") == name, extract_page_items(name))
            for name in dataset_names
        )
    )
    responses = parse_documents(
        current_pages.filter(col("dataset").isin(dataset_names)), "payload"
    )
    records = responses.select(
        "dataset", *PAGE_COLUMNS, posexplode(page_items).alias("item_no", "item")
    )
    return records.selectExpr("dataset", *PAGE_COLUMNS, "item_no", "item.*")
