"""Connected components of a graph given as a table of edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from lapforge.runtime import IterationCheckpointer, materialize


def label_connected_components(
    df: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with the label of its connected component.

    ``edges`` has two node columns. Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node
    merges into the minimum of itself and its neighbours under a pseudo-random order. Each iteration removes a
    constant fraction of the nodes regardless of topology, and no step collects a node's neighbours in one task.
    The first two iterations order by node ID instead, which is enough to contract any star graph.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(_normalize_edges(edges.toDF("a", "b")))
    mappings = []
    while not edges.isEmpty():
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (_node, choice)"
        )
        sort_key = (
            col("choice")
            if len(mappings) < 2
            else xxhash64("choice", lit(len(mappings)))
        )
        mapping = materialize(
            candidates.groupBy("_node").agg(min_by("choice", sort_key).alias("_into"))
        )
        edges = checkpointer.advance(
            _normalize_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
        )
        mappings.append(mapping)
    if not mappings:
        return df
    # Compose the mappings in reverse, smallest first, so that all but one of the joins stay small.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel(mapping.toDF("node", "label"), "label", labels).toDF(
            "_node", "_into"
        )
    return _relabel(df, node_col, labels)


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping, col(column) == col("_node"), "left")
    return joined.withColumn(column, coalesce("_into", column)).drop("_node", "_into")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
