"""Test salted joins, connected components and span merging."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, spark_partition_id, struct

from tests.support import assert_rows, create_df
from tierlake.llm.columns import merge_spans
from tierlake.llm.components import find_component_roots
from tierlake.llm.joins import ROWS_PER_SALT, salted_lookup


def test_salted_lookup_distributes_hot_and_null_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_SALT, 50)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(9000).withColumn(
        "key", expr("elt(int(id % 3) + 1, 'hot', null, string(id))")
    )
    lookup_df = create_df(
        session,
        "key string, value int",
        [("hot", 1), ("2", 2), ("unused", 3), (None, 4)],
    )
    joined_df = salted_lookup(skewed_df, lookup_df, "key", "id").withColumn(
        "task", spark_partition_id()
    )
    assert_rows(joined_df.groupBy("value").count(), [(1, 3000), (2, 1), (None, 5999)])
    assert joined_df.groupBy("task").count().agg(F.max("count")).first()[0] < 2000


def test_shuffled_path_and_star_graphs_form_two_components(spark):
    path_nodes = random.Random(0).sample(range(300), 300)
    edges = [
        *map(sorted, zip(path_nodes, path_nodes[1:], strict=False)),
        *((n, 999) for n in range(500, 600)),
    ]
    expected = [
        *((n, 0) for n in range(1, 300)),
        *((n, 500) for n in [*range(501, 600), 999]),
    ]
    assert_rows(
        find_component_roots(create_df(spark, "low long, high long", edges * 2)),
        expected,
    )


def test_merges_nested_overlapping_and_adjacent_spans(spark):
    spans = [(20, 21), (0, 9), (2, 3), (9, 12), (13, 15), (14, 18), (2, 3)]
    spans_col = array(
        *(
            struct(lit(start).alias("start"), lit(end).alias("end"))
            for start, end in spans
        )
    )
    merged = spark.range(1).select(merge_spans(spans_col)).first()[0]
    assert list(map(tuple, merged)) == [(0, 12), (13, 18), (20, 21)]
