"""Join labels to documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from lapforge.llm.frames import column, prepare_join_side


def resolve_majority_labels(
    labels: DataFrame, label_col: str, id_col: str = "doc_id"
) -> DataFrame:
    """Return one ``label`` per integer ``doc_id``, materialized for joining.

    Values other than 0 and 1 are ignored. Conflicts are resolved by majority vote, and ties resolve to 1.
    """
    vote = column(label_col).try_cast("double").alias("vote")
    votes_df = labels.select(column(id_col).cast("long").alias("doc_id"), vote).filter(
        "vote IN (0, 1)"
    )
    return prepare_join_side(
        votes_df.groupBy("doc_id").agg((avg("vote") >= 0.5).cast("int").alias("label"))
    )


def join_text_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Inner join ``docs`` to their majority labels and return ``text`` and ``label``. Null ids never match."""
    texts_df = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        column(text_col).cast("string").alias("text"),
    )
    return texts_df.join(
        resolve_majority_labels(labels, label_col, id_col), "doc_id"
    ).drop("doc_id")
