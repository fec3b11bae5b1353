"""Flatten JSON with an unknown schema using only built-in Spark expressions.

Each record is converted to an array of leaf values within its row. A single aggregation over those arrays discovers the
columns, and the wide table is then a plain projection. Records are never shuffled or serialized to Python.
"""

import uuid
from collections.abc import Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    expr,
    flatten,
    inline,
    left,
    lit,
    map_entries,
    map_from_arrays,
    map_values,
    parse_json,
    regexp_replace,
    replace,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    when,
)
from pyspark.sql.types import StructField

from lapforge.operators.columns import quoted
from lapforge.runtime import materialize

LEVELS_PER_PASS = 5
MAX_COLUMNS = 2000
OTHER_LEAVES = "other_leaves"

_LEAVES_TYPE = "array<struct<name: string, text: string, is_list: boolean>>"
# Randomized per process so that input data cannot contain the marker, accidentally or deliberately.
_NUMBER_MARK = uuid.uuid4().hex
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def parse_documents(df: DataFrame, name: str) -> DataFrame:
    """Parse the JSON string column ``name`` into a variant from which to select records for ``with_leaves``.

    Numbers are encoded as marker-prefixed strings because a variant would normalize 1.50 to 1.5. Sets a session
    config to allow duplicate keys, keeping the last value. Malformed JSON becomes null.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(
        name,
        try_parse_json(regexp_replace(name, _NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"')),
    )


def with_leaves(
    df: DataFrame,
    record_col: str,
    replacements: Sequence[tuple[str, str]] = ((".", "_"),),
) -> DataFrame:
    """Materialize ``df`` and replace the variant column ``record_col`` with a ``leaves`` array.

    A leaf is any non-null, non-object value at any depth of nested objects. Each has ``name``, ``text`` and
    ``is_list`` fields; arrays are kept intact as JSON. The name is the dot-separated path with ``replacements``
    applied. Leaves are deduplicated by name, keeping the one whose path sorts first. Records that are not objects
    have no leaves.
    """
    nodes = _extract_nested_nodes(
        lit(None).cast("string"), col(record_col), LEVELS_PER_PASS
    )
    df = materialize(df.withColumn("leaves", nodes).drop(record_col))
    while not df.filter(array_contains("leaves.opening", "{")).isEmpty():
        df = materialize(
            df.withColumn("leaves", flatten(transform("leaves", _expand_object_node)))
        )

    def build_leaf(node: Column) -> Column:
        name = node["path"]
        text = node["text"]
        is_list = node["opening"] == "["
        for old, new in replacements:
            name = replace(name, lit(old), lit(new))
        unmarked = when(
            text.contains(_NUMBER_MARK),
            regexp_replace(text, f'"?{_NUMBER_MARK}([^"]*)"?', "$1"),
        )
        return struct(
            name.alias("name"),
            unmarked.otherwise(text).alias("text"),
            is_list.alias("is_list"),
        )

    non_null_nodes = F.filter(
        "leaves", lambda node: node["path"].isNotNull() & node["text"].isNotNull()
    )
    df = df.withColumn("leaves", transform(sort_array(non_null_nodes), build_leaf))
    names = col("leaves.name")
    deduplicated = F.filter(
        "leaves", lambda leaf, index: array_position(names, leaf["name"]) == index + 1
    )
    return df.withColumn(
        "leaves",
        when(array_distinct(names) == names, col("leaves")).otherwise(deduplicated),
    )


def pivot_leaves(
    df: DataFrame, expected_names: Sequence[str] = (), max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Pivot ``leaves`` into one column per name: ``expected_names`` first, then any others found in the data.

    Each column is a string, or a struct of ``text`` and ``is_list`` if it mixes arrays and scalars. Spark column names
    are case-insensitive, so colliding names get a suffix such as ``~2``. If dynamic keys produce more than
    ``max_columns`` names, the least frequent leaves stay in the ``OTHER_LEAVES`` array.
    """
    kind = expr(
        "CASE WHEN every(is_list) THEN 'list' WHEN any(is_list) THEN 'mixed' ELSE 'text' END AS kind"
    )
    leaf_stats = (
        df.select(inline("leaves"))
        .groupBy("name")
        .agg(kind, F.count("*").alias("uses"))
    )
    top_leaves = leaf_stats.orderBy(desc("uses"), "name").take(max_columns + 1)
    kinds = dict.fromkeys(expected_names, "text") | {
        row.name: row.kind for row in sorted(top_leaves[:max_columns])
    }

    columns = [col(quoted(name)) for name in df.columns if name != "leaves"]
    used_names = {
        "",
        OTHER_LEAVES,
        *(name.lower() for name in df.columns if name != "leaves"),
    }
    for name, leaf_kind in kinds.items():
        alias = next(
            c
            for c in chain([name], (f"{name}~{n}" for n in count(2)))
            if c.lower() not in used_names
        )
        used_names.add(alias.lower())
        leaf = try_element_at("leaves", lit(name))
        value = leaf.dropFields("name") if leaf_kind == "mixed" else leaf["text"]
        columns.append(value.alias(alias, metadata={"leaf": name, "kind": leaf_kind}))
    if len(top_leaves) > max_columns:
        overflow_leaves = F.filter(
            map_values("leaves"), lambda entry: ~entry["name"].isin(list(kinds))
        )
        columns.append(overflow_leaves.alias(OTHER_LEAVES))
    return df.withColumn("leaves", map_from_arrays("leaves.name", "leaves")).select(
        *columns
    )


def unpivot_leaves(wide: DataFrame) -> DataFrame:
    """Reverse ``pivot_leaves`` using its column metadata, which is also preserved in Parquet files."""

    def build_leaf(field: StructField) -> Column:
        value = col(quoted(field.name))
        kind = field.metadata["kind"]
        text, is_list = (
            (value["text"], value["is_list"])
            if kind == "mixed"
            else (value, lit(kind == "list"))
        )
        return struct(
            lit(field.metadata["leaf"]).alias("name"),
            text.alias("text"),
            is_list.alias("is_list"),
        )

    leaf_fields = [field for field in wide.schema if "leaf" in field.metadata]
    id_cols = [
        quoted(field.name)
        for field in wide.schema
        if field not in leaf_fields and field.name != OTHER_LEAVES
    ]
    leaves = F.filter(
        array(*map(build_leaf, leaf_fields)).cast(_LEAVES_TYPE),
        lambda leaf: leaf["text"].isNotNull(),
    )
    if OTHER_LEAVES in wide.columns:
        leaves = concat(leaves, OTHER_LEAVES)
    return wide.select(*id_cols, leaves.alias("leaves"))


def _extract_nested_nodes(path: Column, value: Column, max_depth: int) -> Column:
    """Extract values up to ``max_depth`` objects deep, each with its ``path``, ``text`` and any ``opening`` bracket."""
    text = value.cast("string")
    opening = when(
        left(text, lit(1)).isin("[", "{"), left(to_json(value), lit(1))
    ).otherwise("")
    current_node = array(
        struct(path.alias("path"), text.alias("text"), opening.alias("opening"))
    )
    if not max_depth:
        return current_node
    child_nodes = transform(
        map_entries(value.try_cast("map<string, variant>")),
        lambda child: _extract_nested_nodes(
            concat_ws(".", path, child["key"]), child["value"], max_depth - 1
        ),
    )
    return coalesce(flatten(child_nodes), current_node)


def _expand_object_node(node: Column) -> Column:
    child_nodes = _extract_nested_nodes(
        node["path"], parse_json(node["text"]), LEVELS_PER_PASS
    )
    return when(node["opening"] == "{", child_nodes).otherwise(array(node))
