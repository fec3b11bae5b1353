"""Publish the cleaned results only if all dates pass validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapforge.functions.text import is_invalid_date
from lapforge.plans.results.cleaning import clean_results
from lapforge.sources.tables import read_saved_table, write_parquet

PUBLISHED_TABLE = "clean_results"
REJECTED_TABLE = "refused_results"


class InvalidDateError(ValueError):
    """Raised when the results contain an unparseable date."""


def publish_results(results: DataFrame, folder: str, attempt_no: int) -> None:
    """Overwrite ``PUBLISHED_TABLE`` in ``folder`` with the cleaned ``results``, tagged with ``attempt_no``.

    If a date is present but invalid, nothing is published and the error reports the first such value.
    ``REJECTED_TABLE`` always holds the latest attempt's invalid rows. Validating first is much cheaper than a write
    that fails partway through. The write still parses strictly, in case the input changes after validation.
    """
    tagged = results.withColumn("attempt_no", lit(attempt_no))
    if rejected_count := write_parquet(
        clean_results(tagged.filter(is_invalid_date("date_text"))),
        f"{folder}/{REJECTED_TABLE}",
    ):
        rejected = read_saved_table(results.sparkSession, f"{folder}/{REJECTED_TABLE}")
        row_id, date_text = (
            rejected.select("row_id", "date_text").orderBy("row_id").first()
        )
        raise InvalidDateError(
            f"Row {row_id} has the date {date_text!r}. All {rejected_count} such rows are in {folder}/{REJECTED_TABLE}"
        )
    write_parquet(
        clean_results(tagged, strict_dates=True), f"{folder}/{PUBLISHED_TABLE}"
    )


def read_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published rows and the latest attempt's rejected rows, labelled by ``outcome``."""
    published, rejected = (
        read_saved_table(spark, f"{folder}/{name}")
        for name in (PUBLISHED_TABLE, REJECTED_TABLE)
    )
    return published.withColumn("outcome", lit("published")).union(
        rejected.withColumn("outcome", lit("refused"))
    )
