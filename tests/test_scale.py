"""Tests that scalable joins, row numbering and graph traversals match naive implementations and mitigate key skew."""

import random
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc_nulls_last,
    sort_array,
    spark_partition_id,
    when,
)

from musterroll.scale import graphs, skew, staging
from musterroll.scale.ordering import (
    top_n_per_key,
    add_global_row_number,
    add_cumulative_weights,
)
from musterroll.scale.together import run_concurrently
from musterroll.sources import files
from tests.support import configured, sort_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_keyed_df(spark, row_count, id_column, hot=None):
    """Build rows with keys from 0 to 499, one in seven null. If given, `hot` replaces the key in every third row."""
    key = when(col("id") % 7 > 0, col("id") % 500)
    if hot is not None:
        key = when(col("id") % 3 == 0, hot).otherwise(key)
    return spark.range(0, row_count, 1, 4).select(
        col("id").alias(id_column), key.alias("key")
    )


def max_partition_fraction(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, how):
    df = make_keyed_df(spark, 3000, "id", hot=5)
    lookup_df = spark.range(400).select(
        col("id").cast("int").alias("key"), (-col("id")).alias("value")
    )
    assert collect_sorted_rows(
        skew.lookup(df, lookup_df, "key", how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("copies", [False, True])
def test_lookup_distributes_hot_key_across_partitions(spark, copies):
    key = when(col("id") % 3 == 0, 5).otherwise(col("id"))
    df = spark.range(0, 60_000, 1, 32).select(
        (key if copies else col("id")).alias("id"), key.alias("key")
    )
    lookup_df = df.groupBy("key").agg(count("*").alias("rows"))
    assert max_partition_fraction(df.join(lookup_df, "key")) > 1 / 3
    assert max_partition_fraction(skew.lookup(df, lookup_df, "key", "inner")) < 1 / 4


def test_is_broadcastable_requires_known_small_size(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1KB")
    assert skew.is_broadcastable(spark.range(100))
    assert not skew.is_broadcastable(spark.range(1000).limit(1))
    assert not skew.is_broadcastable(spark.createDataFrame([(1,)], "id int"))


def test_detects_hot_keys_by_sampling_large_input(spark, monkeypatch):
    monkeypatch.setattr(skew, "PROBE_BYTES", 40_000)
    hot_keys = skew.HotKeys.find(make_keyed_df(spark, 500_000, "id", hot=5), ["key"])
    assert collect_sorted_rows(
        make_keyed_df(spark, 1000, "id")
        .filter(hot_keys.is_hot())
        .select("key")
        .distinct()
    ) == [(None,), (5,)]
    assert max(hot_keys.parts.values()) == pytest.approx(32 / 3, abs=1.5)


def test_splits_all_hot_keys_regardless_of_count(spark):
    df = spark.range(0, 1200 * 50, 1, 4).select("id", (col("id") % 1200).alias("key"))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with configured(spark, shuffle_conf):
        hot_keys = skew.HotKeys.find(df, ["key"])
    assert len(hot_keys.parts) == 1200 and set(hot_keys.parts.values()) == {4}


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_key(spark, limit):
    df = spark.range(0, 20_000, 1, 4).withColumn("key", col("id") % 2)
    top_n_df = top_n_per_key(df, "key", ["id"], limit, "place")
    assert collect_sorted_rows(top_n_df) == [
        (row_id, row_id % 2, row_id // 2 + 1) for row_id in range(2 * limit)
    ]


def test_lookup_broadcasts_small_filtered_table_once_size_is_known(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20KB")
    df = make_keyed_df(spark, 30_000, "id", hot=5)
    frequent_keys_df = df.groupBy("key").count().filter("count > 5000")
    joined_df = skew.lookup(df, frequent_keys_df, "key", rare=True)
    joined_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(frequent_keys_df, "key", "left")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_keys", [(None, 5, 6), (5, 5, None)])
def test_join_on_key_matches_standard_joins(spark, how, hot_keys):
    base_df, *other_dfs = (
        make_keyed_df(spark, size, f"id{size}", hot)
        for size, hot in zip((490, 90, 60), hot_keys, strict=True)
    )
    expected_df = reduce(
        lambda left, right: left.join(right, "key", how), other_dfs, base_df
    )
    assert collect_sorted_rows(
        skew.join_on_key(base_df, other_dfs, "key", how)
    ) == collect_sorted_rows(expected_df)


def test_join_on_key_mitigates_skew_on_both_sides(spark):
    joined_df = skew.join_on_key(
        make_keyed_df(spark, 900, "a", hot=5),
        [make_keyed_df(spark, 900, "b", hot=5)],
        "key",
    )
    assert max_partition_fraction(joined_df) < 1 / 4


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    df = make_keyed_df(spark, 5000, "id", hot=5)
    expected = sorted(
        df.collect(), key=lambda row: (row.key is None, -(row.key or 0), row.id)
    )
    result_df = add_global_row_number(df, [desc_nulls_last("key"), "id"], "place")
    assert len(result_df.inputFiles()) > 4
    assert collect_sorted_rows(result_df, "place", "id") == [
        (row_number, row.id) for row_number, row in enumerate(expected, start=1)
    ]


def test_cumulative_weights_per_series(spark):
    counts_df = spark.range(900).selectExpr(
        "int(id % 3) * 2 AS series", "id AS value", "id % 5 + 1 AS weight"
    )
    totals, expected = Counter(), []
    for series, value, weight in counts_df.collect():
        expected.append((series, value, totals[series]))
        totals[series] += weight
    result = collect_sorted_rows(
        add_cumulative_weights(counts_df, ["value"], "weight", "series"),
        "series",
        "value",
        "rows_before",
        "rows_total",
    )
    assert result == sorted((*row, totals[row[0]]) for row in expected)


def generate_cyclic_parent_map():
    """Build random parent chains with several roots and cycles, a long chain, and a long cycle with a lower-id tail."""
    rng = random.Random(3)
    parents = {node: rng.choice([None, *range(60)]) for node in range(60)}
    parents |= {node: node + 1 for node in range(100, 170)} | {170: None}
    return (
        parents
        | {node: node + 1 for node in range(200, 245)}
        | {245: 208, 300: 300, 301: None}
    )


def trace_parent_chain(node, parents):
    chain = []
    while node is not None and node not in chain:
        chain.append(node)
        node = parents[node]
    return chain


def test_traverse_parent_chains_matches_naive_traversal(spark):
    parents = generate_cyclic_parent_map()
    nodes = [
        (node, parent, node % 3, node % 2 == 0) for node, parent in parents.items()
    ]
    chains = {node: trace_parent_chain(node, parents) for node in parents}
    expected = [
        (
            node,
            *(
                (chain[-1], len(chain) - 1, chain[-1] % 2 == 0)
                if parents[chain[-1]] is None
                else (None, None, None)
            ),
            sum(
                other_node % 3
                for other_node, other_chain in chains.items()
                if node in other_chain
            ),
            parents[chain[-1]] == node,
        )
        for node, chain in chains.items()
    ]
    result_df = graphs.traverse_parent_chains(
        spark.createDataFrame(
            nodes, "node long, parent long, weight long, mark boolean"
        )
    )
    assert collect_sorted_rows(
        result_df, "node", "top", "depth", "top_mark", "reach", "on_loop"
    ) == sort_rows(expected)


def test_find_ancestors_matches_naive_traversal(spark):
    parents = generate_cyclic_parent_map()
    result_df = graphs.find_ancestors(
        spark.createDataFrame(list(parents.items()), "node long, parent long")
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, ancestor)
        for node in parents
        for ancestor in trace_parent_chain(node, parents)
    )


def test_connected_components_of_chain_star_ring_and_pair(spark):
    expected_components = [
        range(100),
        range(200, 500),
        range(600, 607),
        range(700, 702),
    ]
    edges = [(node, node + 1) for node in range(99)] + [
        (499, node) for node in range(200, 499)
    ]
    edges += [(600 + offset, 600 + (offset + 1) % 7) for offset in range(7)] + [
        (700, 701),
        (701, 700),
    ]
    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("members")
    )
    assert collect_sorted_rows(members_df, "members") == [
        (list(component),) for component in expected_components
    ]


def test_staging_uses_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    path = staging.scratch_folder(spark, "test")
    assert path.startswith(checkpoint_dir or spark.sparkContext.getCheckpointDir())
    assert path != staging.scratch_folder(spark, "test")


def test_temporary_staging_cleans_up_only_tables_staged_in_context(spark):
    retained_df = staging.staged(spark.range(3), "kept")
    with staging.temporary_staging(spark):
        temp_files = staging.staged(retained_df, "temporary").inputFiles()
    assert temp_files and not any(files.exists(spark, path) for path in temp_files)
    assert retained_df.count() == 3


def test_staging_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.scratch_folder(spark, "test")


def test_run_concurrently_raises_first_failure_with_job_name(spark):
    assert run_concurrently(
        spark, {"a": spark.range(3).count, "b": spark.range(4).count}
    ) == {"a": 3, "b": 4}
    with pytest.raises(ZeroDivisionError, match="Failed job: broken"):
        run_concurrently(spark, {"fine": spark.range(3).count, "broken": lambda: 1 / 0})
