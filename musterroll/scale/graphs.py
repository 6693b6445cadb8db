"""Graph algorithms for reporting lines, organisation trees and clusters.

Each algorithm handles cycles and takes a number of iterations logarithmic in the longest chain.
Every iteration is staged, which keeps the query plan small and limits recomputation after executor loss to one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from musterroll.functions.columns import explode_structs, make_struct
from musterroll.scale.skew import lookup
from musterroll.scale.staging import staged, staged_and_measured


def traverse_parent_chains(nodes: DataFrame) -> DataFrame:
    """Follow each node's parent chain to its root using pointer doubling.

    ``nodes`` has the columns ``node``, ``parent`` (another node, or null for a root), ``weight`` and ``mark``. Returns:

    - ``top``, ``depth`` and ``top_mark``: the root, the distance to it and its mark;
      all null if the chain leads into a cycle;
    - ``reach``: the total weight of the node and all its descendants;
    - ``on_loop``: whether the node is part of a cycle.
    """
    node, parent = col("node"), col("parent")
    state = nodes.select(
        "node",
        "weight",
        coalesce(parent, node).alias("ahead"),
        parent.isNotNull().cast("bigint").alias("depth"),
        col("mark").alias("top_mark"),
        col("weight").cast("bigint").alias("reach"),
        node.alias("least_passed"),
        when(lit(False), node).alias("loop"),
    )
    stride = 1
    while True:
        is_unresolved = (col("depth") == stride) & col("loop").isNull()
        state, remaining = staged_and_measured(state, "lines", count_if(is_unresolved))
        if not remaining:
            return _resolve_cycles(state)
        state = _double_pointers(state, stride)
        stride *= 2


def _double_pointers(state: DataFrame, stride: int) -> DataFrame:
    """Extend each path of length ``stride`` with the path of the node it points to."""
    active = state.filter(col("depth") == stride)
    next_hops = state.select(
        col("node").alias("ahead"),
        struct("ahead", "depth", "top_mark", "least_passed", "loop").alias("next"),
    )
    # Consecutive path segments share a minimum node only if it was visited twice. That node identifies the cycle.
    cycle_id = when(
        col("least_passed") == col("next.least_passed"), col("least_passed")
    )
    extended = lookup(active, next_hops, "ahead", "inner").withColumns(
        {
            "ahead": col("next.ahead"),
            "depth": col("depth") + col("next.depth"),
            "top_mark": col("next.top_mark"),
            "least_passed": least("least_passed", "next.least_passed"),
            "loop": coalesce("loop", "next.loop", cycle_id),
        }
    )
    descendant_weights = active.groupBy(col("ahead").alias("node")).agg(
        F.sum("reach").alias("gained")
    )
    return (
        state.filter(col("depth") < stride)
        .unionByName(extended.drop("next"))
        .join(descendant_weights, "node", "left")
        .withColumn("reach", col("reach") + coalesce("gained", lit(0)))
        .drop("gained")
    )


def _resolve_cycles(state: DataFrame) -> DataFrame:
    """Build the final result, flagging the nodes on cycles and correcting their reach.

    At this point, every chain that leads into a cycle points to a node on it, and counts towards all of its nodes.
    """
    cyclic_paths = state.filter(col("loop").isNotNull())
    cycle_weights = cyclic_paths.groupBy("loop").agg(
        F.sum("weight").alias("loop_weight")
    )
    cycle_nodes = lookup(
        cyclic_paths.select(col("ahead").alias("node"), "loop").distinct(),
        cycle_weights,
        "loop",
        "inner",
    )
    has_root = col("loop").isNull()
    return state.join(cycle_nodes.drop("loop"), "node", "left").select(
        "node",
        when(has_root, col("ahead")).alias("top"),
        when(has_root, col("depth")).alias("depth"),
        when(has_root, col("top_mark")).alias("top_mark"),
        coalesce("loop_weight", "reach").alias("reach"),
        col("loop_weight").isNotNull().alias("on_loop"),
    )


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Expand ``node`` and ``parent`` into one row per ``node`` and ``ancestor``. Every node is its own ancestor.

    A parent that is missing from ``nodes`` is listed as an ancestor and ends the chain.
    """
    self_entry = make_struct(ancestor=col("node"), steps=0)
    parent_entry = make_struct(ancestor=col("parent"), steps=1)
    pairs = nodes.select("node", explode_structs([self_entry, parent_entry])).filter(
        col("ancestor").isNotNull()
    )
    stride = 1
    while True:
        frontier = pairs.filter(col("steps") == stride).select(
            "node", col("ancestor").alias("via")
        )
        next_hops = pairs.select(
            col("node").alias("via"), "ancestor", (col("steps") + stride).alias("steps")
        )
        extended = pairs.unionByName(
            lookup(frontier, next_hops, "via", "inner").drop("via")
        )
        shortest_paths = extended.groupBy("node", "ancestor").agg(
            F.min("steps").alias("steps")
        )
        stride *= 2
        pairs, remaining = staged_and_measured(
            shortest_paths, "ancestors", count_if(col("steps") == stride)
        )
        if not remaining:
            return pairs.drop("steps")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, given edges between the integer nodes ``a`` and ``b``.

    In each iteration, every node merges into the neighbour that ranks first in a new random order (randomised
    contraction; Bögeholz, Brand and Todor, 2020). A component drops out once it has contracted to a single node.
    The first iteration ranks by node id, so a group linked directly to its smallest node is resolved immediately.
    """
    merges = []
    for iteration in count():
        edges, remaining = staged_and_measured(edges, "links", F.count("*"))
        if merges and not remaining:
            break
        merges.append(_choose_merge_targets(edges, seed=iteration))
        edges = _contract_edges(edges, merges[-1])

    labels = merges.pop()
    for earlier_labels in reversed(merges):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        labels = lookup(earlier_labels, final_labels, "component").select(
            "node", coalesce("final", "component").alias("component")
        )
    return staged(labels, "components")


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(col_name: str):
        return xxhash64(lit(seed), col_name) if seed else col(col_name)

    min_endpoint = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("target")
    )
    return candidates.groupBy("node").agg(
        min_by("target", sort_key("target")).alias("component")
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    a_relabelled = lookup(edges, targets.toDF("a", "new_a"), "a", "inner").drop("a")
    relabelled = lookup(
        a_relabelled, targets.toDF("b", "new_b"), "b", "inner", costly=True
    )
    cross_edges = relabelled.filter(col("new_a") != col("new_b"))
    return cross_edges.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    ).distinct()
