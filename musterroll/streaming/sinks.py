"""A streaming sink that upserts rows into a table by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from musterroll.scale.ordering import latest_per_key
from musterroll.sources.warehouse import PARTITION_COLUMN, Warehouse


@dataclass(frozen=True)
class UpsertTable:
    """A table that holds the latest row per key across all merged batches, as determined by ``newest_by``.

    The table is hash-partitioned by key, and each batch rewrites only the affected buckets. The first batch fixes the
    number of ``buckets``, which defaults to the shuffle partition count. Older or duplicate rows never change the
    result, so replaying a batch is idempotent.
    """

    warehouse: Warehouse
    name: str
    schema: StructType
    keys: Sequence[str]
    newest_by: Sequence[str]
    buckets: int | None = None

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. On failure, the table is left unchanged."""
        existing_partitions = self.warehouse.parts(self.name)
        configured_buckets = self.buckets or self.warehouse.spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        num_buckets = int(
            existing_partitions[0].rpartition("-")[2]
            if existing_partitions
            else configured_buckets
        )
        bucket_label = concat(
            pmod(xxhash64(*self.keys), lit(num_buckets)).cast("string"),
            lit(f"-of-{num_buckets}"),
        )
        try:
            combined_df = batch_df
            if existing_partitions:
                batch_partitions = {
                    label
                    for (label,) in batch_df.persist()
                    .select(bucket_label)
                    .distinct()
                    .collect()
                }
                if affected_partitions := batch_partitions.intersection(
                    existing_partitions
                ):
                    combined_df = batch_df.unionByName(
                        self.warehouse.read(self.name, *affected_partitions)
                    )
            latest_df = latest_per_key(
                combined_df, self.keys, self.newest_by
            ).withColumn(PARTITION_COLUMN, bucket_label)
            self.warehouse.replace_parts(
                self.name, latest_df.repartition(num_buckets, PARTITION_COLUMN)
            )
        finally:
            batch_df.unpersist()

    def read(self) -> DataFrame:
        if self.name not in self.warehouse:
            return self.warehouse.spark.createDataFrame([], self.schema)
        return self.warehouse.read(self.name)
