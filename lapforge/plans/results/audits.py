"""Data quality audits for cleaning and joins: unparseable values, duplicate keys and missing feature groups."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, lit, struct

from lapforge.functions.text import is_blank
from lapforge.keys import CONSTRUCTOR, DRIVER, RACE
from lapforge.operators.columns import stack_tables
from lapforge.plans.results.cleaning import CONVERSIONS, PARSERS

COMPETITOR_COLUMNS = {
    "race_results": DRIVER,
    "qualifying_results": DRIVER,
    "driver_standings": DRIVER,
    "constructor_standings": CONSTRUCTOR,
}

# For each feature group, a training table column that is non-null when the group is present.
_FEATURE_GROUP_INDICATORS = {
    "qualifying": "quali_position",
    "pit_stops": "pitstop_count",
    "driver_standing": "driver_rank_pre",
    "constructor_standing": "constructor_rank_pre",
    "fp2": "fp2_lap_count",
    "fp3": "fp3_lap_count",
    "q": "q_lap_count",
}


def coercion_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the values in each converted column that are missing, parsed or silently coerced to null."""

    def audit_table(name: str) -> DataFrame:
        counts = [
            struct(
                lit(column).alias("column_name"),
                lit(kind).alias("kind"),
                count_if(is_blank(column)).alias("missing_count"),
                count(PARSERS[kind](column)).alias("parsed_count"),
            )
            for kind, columns in CONVERSIONS[name].items()
            for column in columns
        ]
        return tables[name].agg(
            array(*counts).alias("counts"), count("*").alias("cells")
        )

    return (
        stack_tables({name: audit_table(name) for name in CONVERSIONS})
        .selectExpr("source_table", "inline(counts)", "cells")
        .withColumn("rejected_count", expr("cells - missing_count - parsed_count"))
        .drop("cells")
    )


def duplicate_key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each duplicate key in the training inputs, the retained row and whether the duplicates conflict."""

    def audit_table(df: DataFrame, competitor_col: str) -> DataFrame:
        values_expr = (
            f"struct({', '.join(df.drop('row_id', *RACE, competitor_col).columns)})"
        )
        return (
            df.filter(col(competitor_col).isNotNull())
            .groupBy(*RACE, col(competitor_col).alias("entity_id"))
            .agg(
                count("*").alias("copies"),
                F.min("row_id").alias("kept_row_id"),
                expr(f"min({values_expr}) != max({values_expr}) AS conflicting"),
            )
            .filter("copies > 1")
        )

    return stack_tables(
        {
            name: audit_table(tables[name], column)
            for name, column in COMPETITOR_COLUMNS.items()
        }
    )


def feature_coverage(training_df: DataFrame) -> DataFrame:
    """Count the training table rows that have each feature group, per season."""
    counts = (
        count(indicator).alias(f"with_{group}")
        for group, indicator in _FEATURE_GROUP_INDICATORS.items()
    )
    return training_df.groupBy("season").agg(count("*").alias("row_count"), *counts)
