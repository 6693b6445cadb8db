"""Salted joins that spread a hot key over many tasks.

HR data is full of placeholder values: one person id for all agency cover, one mailbox for everyone without an address.
Adaptive query execution (AQE) splits such a key only if both sides of the join come directly from a shuffle, which is
not the case when one side is an aggregate. These joins therefore detect hot keys first, salt their rows into buckets,
and replicate the other side's rows to every bucket. Hot key detection affects only partitioning, never the result.
"""

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from musterroll.functions.columns import column, make_unique_name
from musterroll.scale.staging import staged

# Input bytes to sample per shuffle partition when counting keys.
PROBE_BYTES = 64 << 10
# Salt buckets per average partition. A key is hot if it would fill more than one bucket.
PARTS_PER_PARTITION = 4
# A bucket smaller than this does not justify replicating the other side.
MIN_PART_ROWS = 500

_UNKNOWN_SIZE = 1 << 62


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the size of the DataFrame's inputs from Spark's statistics. A source without any counts as very large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame's total input size is within the session's broadcast threshold."""
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return estimate_input_bytes(rows) <= int(number) * 1024 ** [
        "",
        "k",
        "m",
        "g",
        "t",
        "p",
    ].index(unit)


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task. ``parts`` maps each key's hash to its number of salt buckets."""

    key: Sequence[StructField]
    parts: Mapping[int, int]

    @classmethod
    def find(
        cls, rows: DataFrame, on: Sequence[str], min_bucket_rows: int = 0
    ) -> "HotKeys":
        """Detect hot keys in a sample. Its size scales with the partition count, as does the possible number of hot keys.

        Increase ``min_bucket_rows`` when many rows will be replicated to each bucket.
        """
        key = [rows.schema[name] for name in on]
        input_bytes = estimate_input_bytes(rows)
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        total_buckets = PARTS_PER_PARTITION * num_partitions
        sample_bytes = PROBE_BYTES * num_partitions
        fraction = (
            sample_bytes / input_bytes
            if sample_bytes < input_bytes < _UNKNOWN_SIZE
            else 1.0
        )
        sample = (
            rows.select(*map(column, on))
            .sample(fraction, seed=0)
            .select(_hash_key(key).alias("hash"))
        )
        top_keys = (
            sample.rollup("hash")
            .count()
            .orderBy(desc("count"), "hash")
            .limit(total_buckets + 1)
        )
        counts = {row["hash"]: row["count"] for row in top_keys.collect()}
        total = counts.pop(None, 0)
        bucket_rows = max(
            max(MIN_PART_ROWS, min_bucket_rows) * fraction, total / total_buckets, 1
        )
        return cls(
            key,
            {
                key_hash: math.ceil(count / bucket_rows)
                for key_hash, count in counts.items()
                if count > bucket_rows
            },
        )

    def __bool__(self) -> bool:
        return bool(self.parts)

    def is_hot(self) -> Column:
        return _hash_key(self.key).isin(list(self.parts))

    def split(self, rows: DataFrame, part: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets, stored in the column ``part``.

        The salt is derived from the row's first column, usually its id, and from its input partition, which spreads
        exact duplicates too. It does not depend on row order, so a retried task assigns the same salts.
        """
        row_hash = xxhash64(spark_partition_id(), column(rows.columns[0]))
        return rows.withColumn(part, pmod(row_hash, self._part_count()).cast("int"))

    def copy(self, rows: DataFrame, part: str) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        return rows.withColumn(part, explode(sequence(lit(0), self._part_count() - 1)))

    def _part_count(self) -> Column:
        bucket_counts = create_map(
            *(lit(value) for entry in self.parts.items() for value in entry)
        )
        return when(self.is_hot(), bucket_counts[_hash_key(self.key)]).otherwise(1)


def _hash_key(key: Sequence[StructField]) -> Column:
    return xxhash64(*(column(field.name).try_cast(field.dataType) for field in key))


def _is_aqe_skew_join_enabled(spark: SparkSession) -> bool:
    settings = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(spark.conf.get(setting).lower() == "true" for setting in settings)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    costly: bool = False,
    rare: bool = False,
    plain: bool = False,
) -> DataFrame:
    """Join possibly skewed rows to a lookup table that has one or a few rows per key and is no larger than its input.

    The table is broadcast if its input is within the session's broadcast threshold. Otherwise, hot keys are salted.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Three hints save work on large inputs:

    - ``costly``: ``rows`` is expensive to compute, so stage it to avoid recomputing it for hot key detection;
    - ``rare``: the table is much smaller than its input, so stage it and use its actual size;
    - ``plain``: neither side is an aggregate or a join, and the result is not grouped or joined on the key again, so
      AQE can split hot keys. The detection scan is skipped unless AQE skew handling is disabled.
    """
    on = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(table):
        return rows.join(broadcast(table), on, how)
    if rare:
        return lookup(rows, staged(table, "lookup"), on, how, costly=costly)
    if plain and _is_aqe_skew_join_enabled(rows.sparkSession):
        return rows.join(table, on, how)
    if costly:
        rows = staged(rows, "lookup")
    hot_keys = HotKeys.find(rows, on)
    if not hot_keys:
        return rows.join(table, on, how)
    salt_col = make_unique_name("_part", [*rows.columns, *table.columns])
    return (
        hot_keys.split(rows, salt_col)
        .join(hot_keys.copy(table, salt_col), [*on, salt_col], how)
        .drop(salt_col)
    )


def join_on_key(
    first: DataFrame, others: Sequence[DataFrame], on: str, how: str = "inner"
) -> DataFrame:
    """Join several tables, any of which may have hot keys, on one shared column. ``how`` is ``inner`` or ``left``.

    Each table is salted on its own hot keys and replicated for those of the others, so it is shuffled only once.
    If a key is hot in several tables, its cross product is distributed over a grid of tasks.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Cannot spread a {how!r} join")
    tables = [first, *(table.filter(column(on).isNotNull()) for table in others)]
    detected = {
        f"_part{index}": HotKeys.find(table, [on])
        for index, table in enumerate(tables)
        if not is_broadcastable(table)
    }
    hot_keys = {salt_col: keys for salt_col, keys in detected.items() if keys}

    def salt_table(index: int) -> DataFrame:
        table = tables[index]
        for salt_col, keys in hot_keys.items():
            table = (
                keys.split(table, salt_col)
                if salt_col == f"_part{index}"
                else keys.copy(table, salt_col)
            )
        return table

    joined = salt_table(0)
    for index in range(1, len(tables)):
        right_hot_keys = hot_keys.get(f"_part{index}")
        if right_hot_keys and how == "left":
            # A key that is hot in this table has matches, so an empty salt bucket must not produce an unmatched row.
            joined = joined.join(
                salt_table(index).withColumn("_matched", lit(True)),
                [on, *hot_keys],
                how,
            )
            joined = joined.filter(col("_matched") | ~right_hot_keys.is_hot()).drop(
                "_matched"
            )
        else:
            joined = joined.join(salt_table(index), [on, *hot_keys], how)
    return joined.drop(*hot_keys)
