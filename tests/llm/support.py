"""Test helpers and small corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapforge.llm.tables import COLUMNS
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "x",
    "12345 !!",
    "\0 a\0b",
    "İSTANBUL ẞ K ſ",
    "😀 日本語 é",
    "a b ▁ ▁c",
]

_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add dummy columns with the given space-separated names, plus one whose name needs quoting."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in [*column_names.split(), "odd.name"])
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 8))) for _ in range(count)
    ]


def generate_text(
    rng: random.Random, count: int, syllables: str = "ta ne ri so mu ka lo pe"
) -> str:
    """Generate sentences with ``count`` words in total, built from the given syllables."""
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(count)
    ]
    return " ".join(
        " ".join(words[start : start + 8]).capitalize() + "."
        for start in range(0, count, 8)
    )


def spaced_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


def plain_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and tokenize on non-alphanumeric ASCII characters."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_TO_LOWER)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_duckdb_query(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables and return its rows."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).fetchall()
