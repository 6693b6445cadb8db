"""Exact deduplication against a persistent digest index.

The index is a Parquet table, bucketed and sorted by digest. Each new batch is reduced to one row per digest and
merge-joined with the index bucket by bucket, and new digests are appended. Neither the index nor the document text is
ever shuffled.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lower,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from musterroll.llm.documents import (
    ROW_KEY,
    WHITESPACE_PATTERN,
    filter_documents,
    row_key,
    text_or_empty,
)
from musterroll.scale.skew import lookup
from musterroll.scale.staging import staged, temporary_folder
from musterroll.sources import files


class DigestIndex:
    """Maps the digest of every text seen so far to its canonical document. Concurrent writers are not supported.

    ``buckets`` applies only when the index is created, and defaults to the session's number of shuffle partitions.
    If ``folder`` is omitted, an empty index is created in the shared checkpoint folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, buckets: int | None = None
    ):
        folder = str(folder or temporary_folder(spark, "digests")).rstrip("/")
        if existing := files.matching(spark, f"{folder}/buckets-*"):
            buckets = int(existing[0].rpartition("-")[2])
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.location = f"{folder}/buckets-{self.buckets}"

    @contextmanager
    def opened(self) -> Iterator[str]:
        """Temporarily register the index as a table and yield its name, since bucketing requires a catalog table."""
        table = f"digest_index_{uuid.uuid4().hex}"
        file_system, location = files.resolve_hadoop_path(self.spark, self.location)
        file_system.mkdirs(location)
        self.spark.sql(
            f"CREATE TABLE {table} (digest BINARY, keep_id BIGINT, keep_hash BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION :location",
            {"location": file_system.makeQualified(location).toString()},
        )
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def unseen(self, table: str, entries: DataFrame) -> DataFrame:
        """Return the entries whose digest is not in the registered index table, with one partition per bucket."""
        indexed = self.spark.table(table).hint("merge")
        return entries.repartition(self.buckets, "digest").join(
            indexed, "digest", "left_anti"
        )

    def admit(self, entries: DataFrame) -> DataFrame:
        """Insert the entries with new digests, then return all entries with their canonical document from the index."""
        with self.opened() as table:
            self.unseen(
                table, entries.select("digest", "keep_id", "keep_hash")
            ).write.insertInto(table)
            batch_digests = entries.drop("keep_id", "keep_hash").repartition(
                self.buckets, "digest"
            )
            return staged(
                batch_digests.join(self.spark.table(table).hint("merge"), "digest"),
                "keepers",
            )


def find_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Group texts that are identical ignoring whitespace, and add one canonical document per group to the index.

    A text that is already indexed keeps its existing canonical document. Otherwise the row with the most code points
    is chosen, with ties broken by smallest id (nulls last). Returns ``doc_id``, ``keep_id``, ``group_size`` (the
    group's row count in this batch), ``kept`` and ``text_sha256``. The operation is idempotent: rerunning a completed
    or failed batch gives the same result and adds no duplicate entries.

    Null, empty and blank texts form one group. Rows with the same id and text get the same decision, and each counts
    toward ``group_size``. Other columns are ignored, and empty input gives empty output. Long texts are hashed in full.
    """
    digest = lower(F.hex("digest")).alias("text_sha256")
    return _verdicts(docs, index).select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns, deduplicated by id and text."""
    return filter_documents(docs, _verdicts(docs, index).select(*ROW_KEY, "kept"))


def _verdicts(docs: DataFrame, index: DigestIndex) -> DataFrame:
    doc_id = col("doc_id").cast("bigint")
    digest = unhex(sha2(regexp_replace(text_or_empty(), WHITESPACE_PATTERN, ""), 256))
    digests = staged(
        docs.select(
            doc_id,
            *row_key(),
            digest.alias("digest"),
            length(text_or_empty()).alias("length"),
        ),
        "digests",
    )
    sort_key = struct(
        -col("length"),
        doc_id.isNull(),
        doc_id.alias("keep_id"),
        col("text_hash").alias("keep_hash"),
    )
    groups = digests.groupBy("digest").agg(
        F.min(sort_key).alias("best"), count("*").alias("group_size")
    )
    canonical = index.admit(
        staged(
            groups.select("digest", "best.keep_id", "best.keep_hash", "group_size"),
            "groups",
        )
    )
    is_canonical = doc_id.eqNullSafe(col("keep_id")) & (
        col("text_hash") == col("keep_hash")
    )
    return lookup(digests, canonical, "digest", "inner").withColumn(
        "kept", is_canonical
    )
