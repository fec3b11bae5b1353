"""Group duplicates by finding the connected components of an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from lapforge.llm.frames import prepare_join_side
from lapforge.operators.graph import label_connected_components
from lapforge.operators.joins import with_group_aggregates


def find_connected_components(edges_df: DataFrame, node_col: str) -> DataFrame:
    """Return each id in a two-column edge list as ``node_col``, with its minimum reachable id as ``component_id``.

    ``edges_df`` is evaluated twice, so it should be cheap to compute.
    """
    edges_df = edges_df.toDF("a", "b")
    nodes_df = edges_df.select(explode(array("a", "b")).alias(node_col)).distinct()
    labelled_df = label_connected_components(
        nodes_df.withColumn("label", col(node_col)), "label", edges_df
    )
    return prepare_join_side(
        with_group_aggregates(
            labelled_df, ["label"], component_id=F.min(node_col)
        ).drop("label")
    )


def with_component(df: DataFrame, node_col: str, components_df: DataFrame) -> DataFrame:
    """Add each row's ``component_id``. A node with no edges is its own component."""
    return df.join(components_df, node_col, "left").withColumn(
        "component_id", coalesce("component_id", node_col)
    )
