"""Flatten and rename columns, union DataFrames and handle missing values. None of these operations shuffle."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from lapforge.functions.text import interval_text_to_seconds
from lapforge.functions.values import micros_to_seconds
from lapforge.operators.types import common_schema, cast_to_common_type

# The project's naming rules for flattened columns: case-sensitive replacements, applied in this order.
NAME_RULES = (
    (".", "_"),
    ("Driver_", "driver_"),
    ("Constructor_", "constructor_"),
    ("Circuit_", "circuit_"),
    ("Time_", "time_"),
    ("AverageSpeed_", "avgSpeed_"),
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from ((field.name, *path) for path in _leaf_paths(field.dataType))
        else:
            yield (field.name,)


def _validate_unique_names(names: list[str]) -> list[str]:
    duplicates = [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}")
    return names


def get_leaf_names(schema: StructType) -> list[str]:
    """Return the path of each leaf field in a schema, joined with ``_``."""
    return ["_".join(path) for path in _leaf_paths(schema)]


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten nested structs into one column per leaf field, named by ``get_leaf_names``. Arrays are left intact."""
    leaves = zip(
        _leaf_paths(df.schema), _validate_unique_names(get_leaf_names(df.schema))
    )
    return df.selectExpr(
        *(f"{'.'.join(map(quoted, path))} AS {quoted(name)}" for path, name in leaves)
    )


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column using ``NAME_RULES``. Raise ``ValueError`` if the new names collide, ignoring case."""
    names = df.columns
    for old, new in NAME_RULES:
        names = [name.replace(old, new) for name in names]
    return df.toDF(*_validate_unique_names(names))


def select_existing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping any that are missing from ``df``."""
    existing = set(df.columns)
    return df.selectExpr(*(quoted(name) for name in names if name in existing))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Columns with mismatched types are cast to their ``common_type``, so 1 and "R" both become strings. Each DataFrame
    is cast directly to that type, so the values do not depend on input order.
    """
    dfs = list(dfs)
    target_types = {
        field.name.lower(): field.dataType
        for field in common_schema(df.schema for df in dfs)
    }

    def align_types(df: DataFrame) -> DataFrame:
        casts = {
            field.name: cast_to_common_type(
                col(quoted(field.name)),
                field.dataType,
                target_types[field.name.lower()],
            )
            for field in df.schema
            if field.dataType != target_types[field.name.lower()]
        }
        return df.withColumns(casts) if casts else df

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(align_types, dfs),
    )


def stack_tables(
    tables: Mapping[str, DataFrame], source_col: str = "source_table"
) -> DataFrame:
    """Combine tables with ``union_by_name``, prepending ``source_col`` with each row's source table name.

    A table that already has ``source_col`` as its first column keeps its existing values.
    """
    return union_by_name(
        (
            df
            if df.columns[0] == source_col
            else df.select(lit(name).alias(source_col), "*")
        )
        for name, df in tables.items()
    )


def convert_durations_to_seconds(
    df: DataFrame, renames: Mapping[str, str]
) -> DataFrame:
    """Convert the duration columns in ``renames`` to seconds and rename them, skipping any missing from ``df``.

    Durations may be stored as integer microseconds, day-time intervals or strings.
    """

    def to_seconds(name: str, data_type: str) -> Column:
        if data_type.startswith("interval"):
            return (
                col(name)
                .cast("interval day to second")
                .cast("decimal(20, 6)")
                .cast("double")
            )
        return (
            interval_text_to_seconds(name)
            if data_type == "string"
            else micros_to_seconds(name)
        )

    converted = {
        name: to_seconds(name, data_type)
        for name, data_type in df.dtypes
        if name in renames
    }
    return df.withColumns(converted).withColumnsRenamed(dict(renames))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, since a single NaN propagates through aggregates."""
    float_cols = {
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    }
    if not float_cols:
        return df
    return df.withColumns(
        {name: expr(f"nanvl({quoted(name)}, NULL)") for name in float_cols}
    )


def fill_with_zero(df: DataFrame) -> DataFrame:
    """Replace null and NaN with 0 in numeric columns, and null with ``"0"`` in string columns."""
    return df.na.fill(0).na.fill("0")
