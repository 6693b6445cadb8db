"""Streaming job entry points.

Each job processes the files that have arrived since its last run with the same ``output_dir``, at most
``files_per_batch`` per micro-batch, and returns its current result table. If ``every`` is set to a trigger interval,
such as ``"5 minutes"``, the job keeps running and polls for new files at that interval.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from musterroll.operators.point_in_time import VERSION_ORDER
from musterroll.operators.settings import DEFAULT_SETTINGS, RuleSettings
from musterroll.scale.staging import scratch_folder
from musterroll.sources.extract import EXTRACT_DATE, Extract
from musterroll.sources.schemas import EMAILS, JOB_HISTORY, PEOPLE, PERSON_ADDRESSES
from musterroll.sources.warehouse import Warehouse
from musterroll.streaming import monitors
from musterroll.streaming.sinks import UpsertTable

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB to keep unbounded state off the heap, unless the session already configures a state store."""
    if spark.conf.get(STATE_STORE, None):
        yield
        return
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def _run_streaming_query(
    writer: DataStreamWriter, output_dir: str, table: str, every: str | None
) -> None:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation", f"{output_dir}/_checkpoints/{table}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _upsert_stream(
    updates_df: DataFrame,
    output_dir: str | None,
    table: str,
    key: str,
    order_by: Sequence[str],
    every: str | None,
) -> DataFrame:
    warehouse = Warehouse(
        updates_df.sparkSession,
        output_dir or scratch_folder(updates_df.sparkSession, "stream"),
    )
    target = UpsertTable(warehouse, table, updates_df.schema, [key], order_by)
    _run_streaming_query(
        updates_df.writeStream.outputMode("update").foreachBatch(target.merge),
        warehouse.folder,
        table,
        every,
    )
    return target.read()


def stream_person_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = EXTRACT_DATE,
    files_per_batch: int | None = None,
    every: str | None = None,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Validate people records as they arrive. The failing ones queue in ``routed_people/route=REVIEW``."""
    output_dir = output_dir or scratch_folder(spark, "stream")
    table = "routed_people"
    routed_df = monitors.route_people(
        Extract(spark, input_dir).arrivals(PEOPLE, files_per_batch), as_of, settings
    )
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", f"{output_dir}/{table}")
    )
    _run_streaming_query(writer, output_dir, table, every)
    return spark.read.schema(routed_df.schema).parquet(f"{output_dir}/{table}")


def stream_shared_emails(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of email addresses used by more than one person, however far apart their rows arrive."""
    shared_emails_df = monitors.track_shared_emails(
        Extract(spark, input_dir).arrivals(EMAILS, files_per_batch)
    )
    with _use_rocksdb_state_store(spark):
        return _upsert_stream(
            shared_emails_df,
            output_dir,
            "shared_emails",
            "email_address",
            ["occurrence_count"],
            every,
        )


def stream_address_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score UK address quality by entry date and flag low-scoring days, updating results as late data arrives."""
    daily_quality_df = monitors.daily_address_quality(
        Extract(spark, input_dir).arrivals(PERSON_ADDRESSES, files_per_batch)
    )
    return _upsert_stream(
        daily_quality_df,
        output_dir,
        "address_alerts",
        "entry_date",
        ["address_count"],
        every,
    )


def stream_assignment_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each assignment from a stream with late, corrected and duplicate rows."""
    assignments_df = Extract(spark, input_dir).arrivals(JOB_HISTORY, files_per_batch)
    versions_df = assignments_df.select(
        "assignment_id",
        "effective_start_date",
        "effective_end_date",
        "person_id",
        "primary_flag",
        "assignment_status_type_id",
        "organization_id",
        "job_id",
        "last_update_date",
    )
    return _upsert_stream(
        versions_df,
        output_dir,
        "newest_assignments",
        "assignment_id",
        VERSION_ORDER,
        every,
    )
