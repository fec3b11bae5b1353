"""Map the timing feed's driver codes to the results feed's driver slugs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by

from lapforge.keys import DRIVER
from lapforge.operators.joins import lookup


def slugs_by_code(drivers: DataFrame) -> DataFrame:
    """Return the slug and number of ``candidates`` per code. An ambiguous code resolves to the last driver listed."""
    return (
        drivers.filter("code IS NOT NULL")
        .groupBy("code")
        .agg(
            max_by("driverid", "driver_key").alias(DRIVER),
            count("*").alias("candidates"),
        )
    )


def with_slug(
    df: DataFrame, drivers: DataFrame, code_col: str = "driver_code"
) -> DataFrame:
    """Replace ``code_col`` in ``df`` with the driver slug. Rows with an unmapped code are dropped."""
    slugs = slugs_by_code(drivers).select(col("code").alias(code_col), DRIVER)
    return lookup(df, slugs, [code_col], "inner").drop(code_col)


def code_report(drivers: DataFrame, laps: DataFrame) -> DataFrame:
    """List every code in either table with its slug, showing which codes are ambiguous or unmapped."""
    by_code = laps.filter("driver_code IS NOT NULL").groupBy(
        col("driver_code").alias("code")
    )
    return (
        slugs_by_code(drivers)
        .join(by_code.agg(count("*").alias("lap_rows")), "code", "full")
        .na.fill(0)
    )
