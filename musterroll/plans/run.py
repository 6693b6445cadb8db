"""Run context shared by all publishing jobs: input extract, output warehouse, run ID and audit logs."""

import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, current_user, lit

from musterroll.operators import audit
from musterroll.operators.settings import DEFAULT_SETTINGS, RuleSettings
from musterroll.scale.staging import scratch_folder
from musterroll.scale.together import create_single_row_df, run_concurrently, union_all
from musterroll.sources.extract import EXTRACT_DATE, Extract
from musterroll.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STEP_LOG = "audit_step_log"
CELL_LOG = "audit_cell_log"
CREATION_LOG = "creation_log"
# Name of the run timestamp column added to each cleaned table.
RUN_STAMP = "dq_copy"


@dataclass(frozen=True)
class Run:
    """Context for one job run. Log entries are keyed by run ID, so logging is idempotent for reruns with that ID."""

    extract: Extract
    warehouse: Warehouse
    as_of: date
    run_id: str
    started: datetime
    settings: RuleSettings

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        required_tables: Iterable[str] = (),
        as_of: date = EXTRACT_DATE,
        run_id: str | None = None,
        settings: RuleSettings = DEFAULT_SETTINGS,
    ) -> "Run":
        """Validate all required input tables up front, then start a run."""
        extract = Extract(spark, input_dir)
        extract.require(required_tables)
        started_at = datetime.now(UTC).replace(tzinfo=None)
        run_id = run_id or f"{started_at:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:6]}"
        warehouse = Warehouse(spark, output_dir or scratch_folder(spark, "output"))
        return cls(extract, warehouse, as_of, run_id, started_at, settings)

    @property
    def spark(self) -> SparkSession:
        return self.extract.spark

    @property
    def time(self) -> Column:
        """The run's start timestamp in UTC, as a literal column."""
        return lit(self.started.isoformat()).cast("timestamp_ntz")

    def label(self, job: str) -> str:
        """Return the label for the table part that a job writes in this run."""
        return f"{self.run_id}.{job}"

    def publish_cleaned(
        self, job: str, rows: DataFrame, **extra_tables: DataFrame
    ) -> DataFrame:
        """Overwrite the job's table and any extra tables, adding the run timestamp, then log the step counts."""
        written_tables, counts = {}, {}
        for table, df in {**extra_tables, job: rows}.items():
            written_tables[table], table_counts = self._replace_counting(
                table, df.withColumn(RUN_STAMP, self.time)
            )
            counts.update(table_counts)
        counts_df = create_single_row_df(
            self.spark,
            *(lit(count).cast("bigint").alias(name) for name, count in counts.items()),
        )
        self.log_steps(audit.unpivot_step_counts(counts_df, job), self.label(job))
        return written_tables[job].drop(RUN_STAMP)

    def publish_together(
        self, report_builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and overwrite several tables concurrently, and return the written DataFrames by table name."""

        def publish_report(table: str) -> DataFrame:
            return self.warehouse.replace(table, report_builders[table]())

        return run_concurrently(
            self.spark,
            {table: partial(publish_report, table) for table in report_builders},
        )

    def publish_logged(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and record the write and its row count in the creation log."""
        written_df, counts = self._replace_counting(table, rows)
        entry_df = create_single_row_df(
            self.spark,
            lit(self.run_id).alias("run_id"),
            lit(table).alias("table_name"),
            lit(counts["rows"]).cast("bigint").alias("row_count"),
            self.time.alias("created_date"),
        )
        self.warehouse.append(CREATION_LOG, entry_df, self.label(table))
        return written_df

    def _replace_counting(
        self, table: str, rows: DataFrame
    ) -> tuple[DataFrame, dict[str, int]]:
        """Overwrite a table, collecting row and step flag counts in the same pass as the write."""
        observation = Observation()
        observed_df = rows.observe(
            observation, F.count("*").alias("rows"), *audit.step_count_exprs(rows)
        )
        written_df = self.warehouse.replace(table, audit.drop_step_flags(observed_df))
        counts = observation.get
        logger.info(
            "Wrote %d rows to %s/%s", counts["rows"], self.warehouse.folder, table
        )
        return written_df, counts

    def log_steps(self, entries_df: DataFrame, label: str) -> None:
        """Append entries to the step log, each with a unique ID and the run timestamp."""
        audit_columns = {
            "log_id": _entry_id(label, "job_name", "operation", "field_name"),
            "operation_date": self.time,
        }
        self.warehouse.append(STEP_LOG, entries_df.withColumns(audit_columns), label)

    def log_cells(self, entries_df: DataFrame, label: str) -> None:
        """Append entries to the cell log, each with a unique ID, the run timestamp and the current user."""
        audit_columns = {
            "log_id": _entry_id(label, "record_type", "record_id", "field_name"),
            "created_date": self.time,
            "created_by": current_user(),
        }
        self.warehouse.append(CELL_LOG, entries_df.withColumns(audit_columns), label)

    def row_counts(
        self, tables: Iterable[str], name_column: str = "table_name"
    ) -> DataFrame:
        """Read the given tables from the warehouse and return their row counts."""
        return union_all(
            self.warehouse.read(table).agg(
                lit(table).alias(name_column), F.count("*").alias("row_count")
            )
            for table in tables
        )


def _entry_id(label: str, *key_columns: str) -> Column:
    return concat_ws("/", lit(label), *key_columns)
