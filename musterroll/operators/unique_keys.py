"""Discover all minimal unique keys (unique column combinations) of a table.

A difference set is the set of columns in which two rows differ, and a key must intersect every one of them. The only
candidates are therefore the minimal hitting sets of the difference sets seen so far (Birnick, Bläsius, Friedrich,
Naumann, Papenbrock and Schirneck, 2020). Candidates are validated in batches against all rows. A unique candidate is a
minimal key, and a non-unique one yields duplicate rows whose difference sets prune many other candidates. The search
ends when every candidate is confirmed unique, without enumerating all column combinations.

Most candidates have many duplicates, so on a large table each is first checked on a sample. Sampling by hash keeps
duplicates together and makes the shuffle size independent of the table size. A sample can only reject a candidate:
those that pass are still validated against all rows. If that validation finds every duplicate pair, the supersets
derived from the candidate need no validation of their own.

A wide table has many overlapping keys. Rows that match on a candidate match on each of its columns, so rows are
bucketed by a pivot, a column shared by many candidates. That single shuffle covers every column set containing the
pivot, including later candidates. Only rows with heavy hitters (values too frequent for one bucket) still need the
validation above. Heavy hitters are detected during the initial single-column checks, so they need no extra scan.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StringType

from musterroll.scale.ordering import top_n_per_key
from musterroll.scale.shipping import ship_package
from musterroll.scale.sieve import BloomFilter
from musterroll.scale.skew import is_broadcastable
from musterroll.scale.staging import staged_and_measured
from musterroll.scale.together import run_concurrently

# Batch size. Each pass shuffles three numbers per row and candidate, so extra candidates are deferred to a later pass.
CANDIDATES_PER_PASS = 96
# Maximum difference sets collected per failed candidate. One is enough, but more reduce the number of passes.
DIFFERENCES_PER_CANDIDATE = 64
# Approximate number of rows sampled per candidate.
TRIAL_ROWS = 100_000
# Approximate maximum number of values (rows times columns) per bucket.
BUCKET_VALUES = 1 << 21
MIN_BUCKETS = 8
# Shuffling this many columns of a row costs about as much as validating one candidate on it.
COLUMNS_PER_CANDIDATE = 4
# Minimum number of rows sampled per bucket to detect heavy hitters.
PROBE_ROWS = 200

# A set of column indices.
ColumnSet = frozenset[int]


class TableKeys(NamedTuple):
    keys: list[tuple[str, ...]]
    distinct_rows: int


class HeavyHitters(NamedTuple):
    """Hashes of a column's values that are too frequent for one bucket, and the fraction of rows they cover."""

    seed: int
    hashes: list[int]
    share: float


def minimal_keys(rows: DataFrame) -> TableKeys:
    """Return all minimal keys of any size, each with its columns in table order.

    Rows are deduplicated first, and nulls compare equal. A table with fewer than two distinct rows has no keys.
    """
    col_indices = range(len(rows.columns))
    distinct_df = rows.toDF(*(f"c{idx}" for idx in col_indices)).distinct()
    distinct_df = distinct_df.withColumn("id", monotonically_increasing_id())
    distinct_df, row_count = staged_and_measured(distinct_df, "rows", F.count("*"))
    candidates, checked, keys = (
        {frozenset([idx]) for idx in col_indices if row_count > 1},
        set(),
        set(),
    )
    buckets = max(math.ceil(row_count * len(col_indices) / BUCKET_VALUES), MIN_BUCKETS)
    unprofiled = set(candidates) if _can_pivot(distinct_df) else set()
    unused_pivots = {}
    pivots = {}
    for seed in count():
        if (
            pivot := _choose_best_pivot(
                candidates - keys, unused_pivots, pivots, len(col_indices)
            )
        ) is not None:
            pivots[pivot] = unused_pivots.pop(pivot)
            for difference in _find_differences_by_pivot(
                distinct_df, candidates, pivot, pivots[pivot], buckets
            ):
                candidates = _extend_hitting_sets(candidates, difference)
            continue
        pending = unprofiled or candidates
        untested_rows = {
            candidate: row_count * _estimate_untested_fraction(candidate, pivots)
            for candidate in pending
        }
        keys |= {candidate for candidate in pending if not untested_rows[candidate]}
        to_sample = {
            candidate
            for candidate in pending - checked
            if untested_rows[candidate] > 2 * TRIAL_ROWS
        }
        if not (
            batch := sorted(to_sample or pending - keys, key=_size_sort_key)[
                :CANDIDATES_PER_PASS
            ]
        ):
            break
        sample_modulus = (
            int(2 * max(map(untested_rows.get, batch))) // TRIAL_ROWS
            if to_sample
            else 1
        )
        if unprofiled:
            sample_modulus = min(
                sample_modulus, math.ceil(BUCKET_VALUES / len(col_indices) / PROBE_ROWS)
            )
        groups_df = _find_hash_match_groups(
            distinct_df, batch, seed, sample_modulus, pivots
        )
        groups_df = groups_df if unprofiled else groups_df.drop("hash", "probed")
        groups_df, group_count = staged_and_measured(groups_df, "groups", F.count("*"))
        counterexamples = (
            _find_counterexamples(distinct_df, groups_df, batch).collect()
            if group_count
            else []
        )
        if unprofiled:
            unused_pivots |= _find_pivot_candidates(
                groups_df, batch, seed, row_count / sample_modulus, buckets
            )
            unprofiled -= set(batch)
        checked.update(batch)
        for difference in sorted(
            {frozenset(row.differing) for row in counterexamples}, key=_size_sort_key
        ):
            candidates = _extend_hitting_sets(candidates, difference)
        if not to_sample:
            resolved = _get_fully_resolved_sets(batch, counterexamples)
            keys |= {
                candidate
                for candidate in candidates
                if any(col_set <= candidate for col_set in resolved)
            }
    key_columns = [
        tuple(rows.columns[idx] for idx in sorted(key))
        for key in sorted(keys, key=_size_sort_key)
    ]
    return TableKeys(key_columns, row_count)


def build_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and minimal key: ``table_name``, ``key_columns``, ``key_size``, ``distinct_rows``."""
    spark = next(iter(tables.values())).sparkSession
    results = run_concurrently(
        spark, {table: partial(minimal_keys, df) for table, df in tables.items()}
    )
    types = {
        "table_name": pa.string(),
        "key_columns": pa.string(),
        "key_size": pa.int32(),
        "distinct_rows": pa.int64(),
    }
    rows = [
        (table, ",".join(key), len(key), total)
        for table, (keys, total) in results.items()
        for key in keys
    ]
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, pa.struct(types)))
    )


def _size_sort_key(columns: ColumnSet) -> tuple:
    return len(columns), sorted(columns)


def _extend_hitting_sets(
    candidates: Iterable[ColumnSet], difference: ColumnSet
) -> set[ColumnSet]:
    """Return the minimal column sets that contain a candidate and intersect the difference set."""
    hitting = {candidate for candidate in candidates if candidate & difference}
    extended = {
        candidate | {idx}
        for candidate in candidates
        if candidate not in hitting
        for idx in difference
    }
    return hitting | {
        superset
        for superset in extended
        if not any(candidate <= superset for candidate in hitting)
    }


def _get_fully_resolved_sets(
    tested: Sequence[ColumnSet], counterexamples: Sequence[Row]
) -> list[ColumnSet]:
    """Given column sets tested on all rows, return those whose counterexamples cover every duplicate pair.

    Duplicates on a superset are among those pairs, so a superset that intersects all their difference sets is unique.
    """
    counts = Counter(row.candidate for row in counterexamples)
    incomplete = {
        idx
        for idx, num_differences in counts.items()
        if num_differences >= DIFFERENCES_PER_CANDIDATE
    }
    incomplete |= {row.candidate for row in counterexamples if row.has_more}
    return [candidate for idx, candidate in enumerate(tested) if idx not in incomplete]


def _can_pivot(rows: DataFrame) -> bool:
    """Check that no column is nested or collated, since values within a bucket are compared as stored."""
    data_types = [field.dataType for field in rows.schema]
    return all(
        dt == StringType() if isinstance(dt, StringType) else isinstance(dt, AtomicType)
        for dt in data_types
    )


def _find_pivot_candidates(
    groups_df: DataFrame,
    columns: Sequence[ColumnSet],
    seed: int,
    sample_size: float,
    buckets: int,
) -> dict[int, HeavyHitters]:
    """Return the heavy hitters of each single column, from its hash groups in a sample of ``sample_size`` rows.

    The sample only determines which of the two validation paths a row takes and never affects the result.
    """
    frequent = groups_df.filter(col("probed") > sample_size / buckets).groupBy(
        "candidate"
    )
    stats = frequent.agg(collect_list("hash"), F.sum("probed") / sample_size).collect()
    heavy_hitters = {
        i: HeavyHitters(seed, hashes, min(share, 1)) for i, hashes, share in stats
    }
    return {
        col_idx: heavy_hitters.get(i, HeavyHitters(seed, [], 0))
        for i, (col_idx,) in enumerate(columns)
    }


def _heavy_hitter_predicate(col_idx: int, heavy_hitters: HeavyHitters) -> str:
    hashes = ", ".join(f"{hash_value}L" for hash_value in heavy_hitters.hashes)
    return (
        f"xxhash64(xxhash64({heavy_hitters.seed}, c{col_idx})) IN ({hashes})"
        if hashes
        else "false"
    )


def _estimate_untested_fraction(
    candidate: ColumnSet, pivots: Mapping[int, HeavyHitters]
) -> float:
    """Estimate the fraction of rows a candidate must still be validated on. It is zero only if no rows remain."""
    return min((pivots[idx].share for idx in candidate if idx in pivots), default=1)


def _choose_best_pivot(
    candidates: Iterable[ColumnSet],
    unused: Mapping[int, HeavyHitters],
    pivots: Mapping[int, HeavyHitters],
    width: int,
) -> int | None:
    """Return the column that saves the most validation work, or None if none is worth the bucketing shuffle."""
    savings = Counter(
        {
            idx: (hitters.share - 1) * width / COLUMNS_PER_CANDIDATE
            for idx, hitters in unused.items()
        }
    )
    for candidate in candidates:
        untested_fraction = _estimate_untested_fraction(candidate, pivots)
        savings.update(
            {
                idx: untested_fraction * (1 - unused[idx].share)
                for idx in candidate
                if idx in unused
            }
        )
    return next(
        (idx for idx, net_saving in savings.most_common(1) if net_saving >= 1), None
    )


def _find_differences_by_pivot(
    rows: DataFrame,
    candidates: set[ColumnSet],
    pivot: int,
    heavy_hitters: HeavyHitters,
    buckets: int,
) -> list[ColumnSet]:
    """Bucket the rows by the pivot column and return the additional difference sets found.

    Excluding heavy-hitter rows, any set that contains the pivot and a candidate and intersects all of them is unique.
    """
    ship_package(rows.sparkSession)
    with_pivot = _extend_hitting_sets(candidates, frozenset([pivot]))
    bucketed_df = rows.filter(
        f"NOT {_heavy_hitter_predicate(pivot, heavy_hitters)}"
    ).drop("id")
    bucketed_df = bucketed_df.withColumn(
        "bucket", pmod(xxhash64(f"c{pivot}"), lit(buckets))
    )
    differences_df = bucketed_df.groupBy("bucket").applyInArrow(
        lambda bucket: _find_bucket_differences(
            bucket.drop_columns("bucket"), with_pivot
        ),
        "differing array<int>",
    )
    return sorted(
        (frozenset(row.differing) for row in differences_df.distinct().collect()),
        key=_size_sort_key,
    )


def _find_bucket_differences(bucket: pa.Table, candidates: set[ColumnSet]) -> pa.Table:
    """Return the difference sets needed to extend the candidates until all are unique within this bucket."""
    codes = np.array(
        [
            values.combine_chunks().dictionary_encode("encode").indices
            for values in bucket.columns
        ]
    )
    cardinality, prefix_cache, validated, differences = codes.max(axis=1), {}, set(), []
    while pending := candidates - validated:
        for indices in sorted(
            tuple(sorted(col_set, key=lambda idx: (-cardinality[idx], idx)))
            for col_set in pending
        ):
            if frozenset(indices) not in candidates:
                continue
            prefix_cache = {
                prefix: dups
                for prefix, dups in prefix_cache.items()
                if prefix == indices[: len(prefix)]
            }
            row_ids, group_ids = _find_duplicate_rows(codes, indices, prefix_cache)
            if not len(row_ids):
                validated.add(frozenset(indices))
                continue
            pairs = np.flatnonzero(group_ids[1:] == group_ids[:-1])
            pairs = pairs[:: math.ceil(len(pairs) / DIFFERENCES_PER_CANDIDATE)]
            diff_masks = (codes[:, row_ids[pairs]] != codes[:, row_ids[pairs + 1]]).T
            for difference in sorted(
                {frozenset(np.flatnonzero(mask).tolist()) for mask in diff_masks},
                key=len,
            ):
                if not all(candidate & difference for candidate in candidates):
                    candidates = _extend_hitting_sets(candidates, difference)
                    differences.append(sorted(difference))
    return pa.table({"differing": pa.array(differences, pa.list_(pa.int32()))})


def _find_duplicate_rows(
    codes: np.ndarray, col_indices: tuple[int, ...], known: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and group IDs of duplicates on these columns, memoized in ``known`` by column prefix."""
    row_count = codes.shape[1]
    if not col_indices:
        return np.arange(row_count), np.zeros(row_count, np.int64)
    if col_indices not in known:
        row_ids, group_ids = _find_duplicate_rows(codes, col_indices[:-1], known)
        group_keys = group_ids * row_count + codes[col_indices[-1], row_ids]
        order = np.argsort(group_keys)
        matches_previous = np.diff(group_keys[order], prepend=-1) == 0
        is_duplicate = matches_previous | np.roll(matches_previous, -1)
        known[col_indices] = (
            row_ids[order[is_duplicate]],
            np.cumsum(~matches_previous)[is_duplicate],
        )
    return known[col_indices]


def _find_hash_match_groups(
    rows: DataFrame,
    candidates: Sequence[ColumnSet],
    seed: int,
    sample_modulus: int,
    pivots: Mapping[int, HeavyHitters],
) -> DataFrame:
    """Return the ``first`` and ``last`` ID of each group of rows that share a ``hash``, per ``candidate`` index.

    Samples one in ``sample_modulus`` hashes, plus rows at the same rate to catch low-cardinality candidates.
    ``probed`` counts the latter. A candidate is only checked on rows with a heavy hitter in each of its pivot columns.
    """
    cols = rows.columns[:-1]
    flags = (
        f"{_heavy_hitter_predicate(idx, hitters)} AS crowded{idx}"
        for idx, hitters in pivots.items()
    )
    hashed_df = rows.selectExpr(
        "id",
        *flags,
        *(f"xxhash64({seed}, {name}) AS h{idx}" for idx, name in enumerate(cols)),
    )
    filters = [
        " AND ".join(f"crowded{idx}" for idx in pivots if idx in col_set) or "true"
        for col_set in candidates
    ]
    hash_exprs = ", ".join(
        f"if({condition}, xxhash64({', '.join(f'h{idx}' for idx in sorted(col_set))}), NULL)"
        for col_set, condition in zip(candidates, filters, strict=True)
    )
    is_sampled_row = col("id") % sample_modulus == 0
    return (
        hashed_df.filter(" OR ".join(sorted(set(filters))))
        .selectExpr("id", f"posexplode(array({hash_exprs})) AS (candidate, hash)")
        .filter(
            col("hash").isNotNull()
            & ((col("hash") % sample_modulus == 0) | is_sampled_row)
        )
        .groupBy("candidate", "hash")
        .agg(
            F.min("id").alias("first"),
            F.max("id").alias("last"),
            (F.count("*") > 2).alias("has_more"),
            count_if(is_sampled_row).alias("probed"),
        )
        .filter(col("first") < col("last"))
    )


def _find_counterexamples(
    rows: DataFrame, groups_df: DataFrame, candidates: Sequence[ColumnSet]
) -> DataFrame:
    """Return a capped number of difference sets (``differing``) per ``candidate`` index that may have duplicates.

    The first and last row of each group are compared by value. A hash collision is ignored unless the group
    ``has_more`` rows, in which case the candidate is validated again with another seed.
    """
    cols = rows.columns[:-1]
    ids_df = groups_df.select(
        "first",
        "last",
        "candidate",
        "has_more",
        explode(array("first", "last")).alias("id"),
    )
    if is_broadcastable(ids_df):
        matched_df = rows.join(broadcast(ids_df), "id")
    else:
        matched_df = BloomFilter(ids_df.select("id")).hits(rows).join(ids_df, "id")
    pairs_df = matched_df.groupBy("first", "last").agg(
        min_by(struct(*cols), "id").alias("first_row"),
        max_by(struct(*cols), "id").alias("last_row"),
        collect_set(struct("candidate", "has_more")).alias("suspected"),
    )

    diff_exprs = ", ".join(
        f"if(first_row.{name} <=> last_row.{name}, -1, {idx})"
        for idx, name in enumerate(cols)
    )
    candidate_arrays = ", ".join(
        f"array({', '.join(map(str, col_set))})" for col_set in candidates
    )
    counterexamples_df = (
        pairs_df.selectExpr(
            f"array_remove(array({diff_exprs}), -1) AS differing", "suspected"
        )
        .selectExpr("differing", "inline(suspected)")
        .filter(
            f"has_more OR NOT arrays_overlap(differing, array({candidate_arrays})[candidate])"
        )
        .groupBy("candidate", "differing")
        .agg(bool_or("has_more").alias("has_more"))
    )
    smallest_first = [size("differing"), "differing"]
    return top_n_per_key(
        counterexamples_df,
        "candidate",
        smallest_first,
        DIFFERENCES_PER_CANDIDATE,
        "place",
    )
