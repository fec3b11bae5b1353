"""Schema discovery for the feed: find and save all record fields, including those that no schema declares."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, inline, lit

from lapforge.keys import RACE
from lapforge.operators.columns import NAME_RULES, get_leaf_names, union_by_name
from lapforge.operators.joins import lookup
from lapforge.operators.json_leaves import unpivot_leaves, pivot_leaves, with_leaves
from lapforge.plans.feed.ingest import TABLES, prepare_pages
from lapforge.plans.feed.tables import CIRCUIT_CONTEXT, RACE_FACTS
from lapforge.runtime import create_literal_df, run_concurrently, scratch_space
from lapforge.sources.feed import DATASETS, REFERENCE_DATASETS, read_variant_records
from lapforge.sources.publishing import published_together
from lapforge.sources.tables import read_saved_table, save_unless_empty

_RECORD_KEY = ["page_id", "record_no"]
_SAVED_LEAVES_SCHEMA = """page_id bigint, dataset string, season int, round bigint, record_no int, column_name string,
    value_text string, list_length int"""


def profile_feed_columns(current_pages_df: DataFrame) -> DataFrame:
    """List each dataset's flattened columns and count the records that populate each one."""
    records_df = with_leaves(
        read_variant_records(current_pages_df).select("dataset", "record"),
        "record",
        NAME_RULES,
    )
    record_counts_df = records_df.groupBy("dataset").agg(
        count("*").alias("record_count")
    )
    column_names_df = records_df.select(
        "dataset", explode("leaves.name").alias("column_name")
    )
    return (
        column_names_df.groupBy("dataset", "column_name")
        .agg(count("*").alias("filled_count"))
        .join(record_counts_df, "dataset")
    )


def flatten_records(
    current_pages_df: DataFrame, dataset: str, context_cols: Sequence[str]
) -> DataFrame:
    """Flatten a dataset's records into the page's ``context_cols``, declared leaf fields, then undeclared ones.

    Columns are named by their path, joined with ``_``. A page column overrides a leaf field with exactly the same name.
    """
    records_df = with_leaves(
        read_variant_records(current_pages_df, [dataset]).select(
            *context_cols, "record"
        ),
        "record",
    )
    filtered_df = records_df.withColumn(
        "leaves", F.filter("leaves", lambda leaf: ~leaf["name"].isin(*context_cols))
    )
    return pivot_leaves(
        filtered_df,
        [
            leaf
            for leaf in get_leaf_names(DATASETS[dataset].record)
            if leaf not in context_cols
        ],
    )


def save_full_tables(pages_df: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Save each feed table as Parquet with a column for every record field, including undeclared ones.

    Each row starts with its page ID, position within the page and race context. Empty datasets are not written.
    No table is replaced until all are written. Returns the saved tables keyed by dataset.
    """
    spark = pages_df.sparkSession
    with scratch_space(spark), published_together(spark):
        current_pages_df, calendar_df = prepare_pages(pages_df)

        def save_table(table_name: str) -> int:
            return save_unless_empty(
                _build_full_table(current_pages_df, TABLES[table_name], calendar_df),
                f"{output_dir}/{table_name}",
            )

        row_counts = run_concurrently(spark, save_table, TABLES)
    return {
        TABLES[table_name]: read_saved_table(spark, f"{output_dir}/{table_name}")
        for table_name, row_count in zip(TABLES, row_counts)
        if row_count
    }


def unpivot_full_tables(tables: dict[str, DataFrame], pages_df: DataFrame) -> DataFrame:
    """Unpivot the full tables to one row per non-null value, with its text or, for arrays, its length."""

    def unpivot_table(dataset: str) -> DataFrame:
        records_df = unpivot_leaves(tables[dataset]).withColumn("dataset", lit(dataset))
        if dataset in REFERENCE_DATASETS:
            records_df = records_df.join(
                pages_df.select("page_id", "dataset", *RACE), ["page_id", "dataset"]
            )
        return records_df.select(
            "dataset", *RACE, *_RECORD_KEY, inline("leaves")
        ).selectExpr(
            *("page_id", "dataset", *RACE, "record_no", "name AS column_name"),
            "if(is_list, NULL, text) AS value_text",
            "if(is_list, json_array_length(text), NULL) AS list_length",
        )

    return union_by_name(
        [
            create_literal_df(pages_df.sparkSession, _SAVED_LEAVES_SCHEMA),
            *map(unpivot_table, tables),
        ]
    )


def _build_full_table(
    current_pages_df: DataFrame, dataset: str, calendar_df: DataFrame
) -> DataFrame:
    context_cols = (
        []
        if dataset in REFERENCE_DATASETS
        else [*RACE, *(CIRCUIT_CONTEXT if dataset in RACE_FACTS else [])]
    )
    records_df = read_variant_records(current_pages_df, [dataset]).selectExpr(
        "page_id", "item_no AS record_no", *context_cols, "record"
    )
    records_df = with_leaves(records_df, "record", NAME_RULES)
    if dataset in RACE_FACTS:
        races_df = calendar_df.drop("race_date")
        records_df = lookup(records_df, races_df, RACE).select(
            *_RECORD_KEY,
            *races_df.columns,
            *records_df.drop(*_RECORD_KEY, *RACE).columns,
        )
    return pivot_leaves(records_df)
