from pyspark.sql.functions import col, collect_list, sort_array

from lapforge.operators.graph import label_connected_components
from tests.support import assert_rows, make_df


def test_assigns_unique_label_to_each_connected_component(spark):
    chain = [(node, node + 1) for node in range(19)]
    star = [(node, 20) for node in range(21, 30)]
    edges_df = make_df(
        spark, "one bigint, other bigint", [*chain, *star, (30, 31), (31, 30), (32, 32)]
    )
    labelled_df = label_connected_components(
        spark.range(34).withColumn("label", col("id")), "label", edges_df
    )
    components_df = (
        labelled_df.groupBy("label").agg(sort_array(collect_list("id"))).drop("label")
    )
    assert_rows(
        components_df,
        [(list(range(20)),), (list(range(20, 30)),), ([30, 31],), ([32],), ([33],)],
    )
