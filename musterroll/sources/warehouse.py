"""Store result tables as plain Parquet folders that any tool can read and that a failed job leaves unchanged.

Spark writes new data to a staging folder, which is then committed by renaming it to the table's path. Log and history
tables grow by adding partitions, stored as ``table_part=<label>`` under the table's folder.

Overwritten data is deleted only if the current run wrote it. Anything else is archived under ``_superseded``, where
retention is managed externally.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from musterroll.scale.together import run_concurrently
from musterroll.sources import files
from musterroll.sources.extract import MissingInputError, require_columns

PARTITION_COLUMN = "table_part"

_RENAME_LOCK = RLock()


class Warehouse:
    """A folder of result tables. Each table supports only one writer process at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._schemas: dict[str, StructType] = {}
        self._written: dict[str, list[str]] = {}

    def __contains__(self, table: str) -> bool:
        return bool(self._contents(table))

    def path(self, table: str, label: str = "") -> str:
        return (
            f"{self.folder}/{table}/{PARTITION_COLUMN}={label}"
            if label
            else f"{self.folder}/{table}"
        )

    def tables(self) -> list[str]:
        return [
            name
            for name in files.list_folder(self.spark, self.folder)
            if not name.startswith(("_", "."))
        ]

    def parts(self, table: str) -> list[str]:
        """Return the table's partition labels."""
        return _parse_partition_values(self._contents(table))

    def version(self, table: str) -> str:
        """Return a version hash of the table's folder listing. Spark uses unique file names for every write."""
        return hashlib.sha256(" ".join(self._contents(table)).encode()).hexdigest()[:16]

    def superseded(self) -> list[str]:
        """List the archived folders that later runs have replaced. They are never read."""
        archive_dir = f"{self.folder}/_superseded"
        table_dirs = [
            f"{archive_dir}/{table}"
            for table in files.list_folder(self.spark, archive_dir)
        ]
        return [
            f"{table_dir}/{name}"
            for table_dir in table_dirs
            for name in files.list_folder(self.spark, table_dir)
        ]

    def read(self, table: str, *labels: str) -> DataFrame:
        """Read the whole table, or only the partitions with the given labels."""
        if not (entries := files.list_folder(self.spark, self.path(table))):
            raise FileNotFoundError(f"No table {table} in {self.folder}")
        reader = (
            self.spark.read.schema(self._schemas[table])
            if table in self._schemas
            else self.spark.read
        )
        return reader.parquet(
            *(
                self.path(table, label)
                for label in labels or _parse_partition_values(entries) or [""]
            )
        )

    def replace(self, table: str, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table, or only the partition with the given label, and read back the written data."""
        if not re.fullmatch(r"[\w.-]*", label):
            raise ValueError(
                f"A label or run id may hold only letters, digits, '_', '.' and '-', unlike {label!r}"
            )
        with self._incoming() as staging_dir:
            self._prepare(table, df, staging_dir, label)
            self._put_in_place({(table, label): staging_dir})
        self._schemas[table] = df.schema
        return self.spark.read.schema(df.schema).parquet(self.path(table, label))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables. On failure, none of them is changed."""
        with self._incoming() as staging_dir:
            write_tasks = {
                table: partial(self._prepare, table, df, f"{staging_dir}/{table}")
                for table, df in tables.items()
            }
            run_concurrently(self.spark, write_tasks)
            self._put_in_place(
                {(table, ""): f"{staging_dir}/{table}" for table in tables}
            )
        self._schemas |= {table: df.schema for table, df in tables.items()}
        return {table: self.read(table) for table in tables}

    def replace_parts(self, table: str, df: DataFrame) -> None:
        """Overwrite the partitions present in the ``table_part`` column. On failure, none of them is changed."""
        with self._incoming() as staging_dir:
            self._prepare(table, df, staging_dir, partitioned=True)
            labels = _parse_partition_values(files.list_folder(self.spark, staging_dir))
            self._put_in_place(
                {
                    (table, label): f"{staging_dir}/{PARTITION_COLUMN}={label}"
                    for label in labels
                }
            )
        self._schemas[table] = df.drop(PARTITION_COLUMN).schema

    def append(self, table: str, df: DataFrame, label: str) -> None:
        """Append the rows as a new partition. Skips the write if the label exists, so retries are idempotent."""
        if not label:
            raise ValueError("A part needs a label")
        if label not in self.parts(table):
            self.replace(table, df, label)

    @contextmanager
    def _incoming(self) -> Iterator[str]:
        """Yield a unique staging path that is hidden from table readers and deleted on exit."""
        staging_dir = f"{self.folder}/_incoming-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            files.remove_folder(self.spark, staging_dir)

    def _prepare(
        self,
        table: str,
        df: DataFrame,
        staging_dir: str,
        label: str = "",
        *,
        partitioned: bool = False,
    ) -> None:
        if (label or partitioned) and files.exists(
            self.spark, f"{self.path(table)}/_SUCCESS"
        ):
            raise ValueError(f"{table} was written whole, so it cannot take parts")
        df.write.partitionBy([PARTITION_COLUMN] if partitioned else []).parquet(
            staging_dir
        )

    def _put_in_place(self, staging_dirs: Mapping[tuple[str, str], str]) -> None:
        """Back up the existing folders and commit the staged ones by renaming. If any rename fails, roll all back."""
        with _RENAME_LOCK:
            tables = {table for table, _ in staging_dirs}
            renames = []
            completed_renames = []
            for table in tables:
                self._settle(table)
            for (table, label), staging_dir in staging_dirs.items():
                if files.exists(self.spark, self.path(table, label)):
                    renames.append(
                        (
                            self.path(table, label),
                            f"{self._outgoing(table)}/{PARTITION_COLUMN}={label}",
                        )
                    )
                renames.append((staging_dir, self.path(table, label)))
            try:
                for source, target in renames:
                    files.rename(self.spark, source, target)
                    completed_renames.append((source, target))
            except Exception:
                for source, target in reversed(completed_renames):
                    files.rename(self.spark, target, source)
                raise
            if len(renames) > len(staging_dirs):
                for table in tables:
                    self._settle(table)
            for table_partition in staging_dirs:
                self._written[self.path(*table_partition)] = files.list_folder(
                    self.spark, self.path(*table_partition)
                )

    def _settle(self, table: str) -> None:
        """Delete or archive the table's backups, restoring any whose target path is missing after a crash."""
        for label in _parse_partition_values(
            files.list_folder(self.spark, self._outgoing(table))
        ):
            backup_path = f"{self._outgoing(table)}/{PARTITION_COLUMN}={label}"
            target_path = self.path(table, label)
            if not files.exists(self.spark, target_path):
                files.rename(self.spark, backup_path, target_path)
            elif files.list_folder(self.spark, backup_path) == self._written.get(
                target_path
            ):
                files.remove_folder(self.spark, backup_path)
            else:
                archive_name = (
                    f"{datetime.now(UTC):%Y%m%d_%H%M%S_%f}-{label or 'whole'}"
                )
                files.rename(
                    self.spark,
                    backup_path,
                    f"{self.folder}/_superseded/{table}/{archive_name}",
                )

    def _outgoing(self, table: str) -> str:
        return f"{self.folder}/_outgoing/{table}"

    def _contents(self, table: str) -> list[str]:
        with _RENAME_LOCK:
            self._settle(table)
            return files.list_folder(self.spark, self.path(table))


def _parse_partition_values(names: Iterable[str]) -> list[str]:
    return [
        name.removeprefix(f"{PARTITION_COLUMN}=")
        for name in names
        if name.startswith(f"{PARTITION_COLUMN}=")
    ]


def read_parquet_table(
    spark: SparkSession, path: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read the Parquet table at ``path`` and validate that it has the required columns."""
    folder, _, table = str(path).rstrip("/").rpartition("/")
    if not files.exists(spark, str(path)):
        raise MissingInputError(f"Missing table: {path}")
    df = spark.read.parquet(str(path)).drop(PARTITION_COLUMN)
    require_columns(folder, {table: df}, {table: required_columns})
    return df
