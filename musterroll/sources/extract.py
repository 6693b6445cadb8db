"""Read and validate the folder of HR tables that every job takes as input."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from musterroll.scale.together import run_concurrently
from musterroll.sources import files
from musterroll.sources.schemas import COLUMNS, get_schema_ddl

# Default as-of date for jobs.
EXTRACT_DATE = date(2025, 1, 15)


class MissingInputError(Exception):
    """Raised when required tables or columns are missing. The message lists all of them."""


def require_columns(
    folder: str,
    tables: Mapping[str, DataFrame],
    required_columns: Mapping[str, Iterable[str]],
) -> None:
    """Raise a single error listing every required column that is missing from the tables."""
    missing = []
    for table, df in tables.items():
        actual_columns = {name.lower() for name in df.columns}
        missing += [
            f"{table}.{name}"
            for name in dict.fromkeys(required_columns.get(table, ()))
            if name.lower() not in actual_columns
        ]
    if missing:
        raise MissingInputError(
            f"Missing input columns in {folder}: {', '.join(missing)}"
        )


class Extract:
    """An input folder with one Parquet file or folder per table, named ``<table>.parquet``.

    A table's files are listed once, so everything computed from one ``Extract`` sees the same snapshot of the input.
    Columns are validated on first use, because Spark would read a declared column missing from the files as null.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        """Return an HR table with its declared schema, or any other table with its inferred schema."""
        if table not in self._tables:
            self.require([table])
        return self._tables[table]

    def __contains__(self, table: str) -> bool:
        return files.exists(self.spark, self.path(table))

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        names = list(names)
        self.require(names)
        return {name: self[name] for name in names}

    def as_found(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the tables with schemas inferred from their files, for jobs that inspect the schema itself."""
        paths = self._existing_paths(names)
        return run_concurrently(
            self.spark,
            {
                name: partial(self.spark.read.parquet, path)
                for name, path in paths.items()
            },
        )

    def _existing_paths(self, names: Iterable[str]) -> dict[str, str]:
        paths = {name: self.path(name) for name in names}
        if missing := [name for name in paths if name not in self]:
            raise MissingInputError(
                f"Missing input tables in {self.folder}: {', '.join(missing)}"
            )
        return paths

    def arrivals(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, validating its columns if it already has files."""
        try:
            self.require([table])
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        reader = self.spark.readStream.schema(get_schema_ddl(table))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path would have to be a folder, whereas a glob pattern can also match a single file.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")

    def require(self, names: Iterable[str]) -> None:
        """Load the tables, raising a single error for all missing tables or, if all exist, all missing columns."""
        paths = self._existing_paths(name for name in names if name not in self._tables)
        declared_names = [name for name in paths if name in COLUMNS]
        declared_dfs = {
            name: self.spark.read.schema(get_schema_ddl(name)).parquet(paths[name])
            for name in declared_names
        }
        # Footers omit partition columns and may differ in case, so fall back to schema inference if this check fails.
        validated_names = [
            name
            for name in declared_names
            if files.footer_has_columns(declared_dfs[name])
        ]
        inferred_dfs = self.as_found(
            name for name in paths if name not in validated_names
        )
        require_columns(self.folder, inferred_dfs, COLUMNS)
        for name, df in (inferred_dfs | declared_dfs).items():
            self._tables.setdefault(name, df)

    def state(self, names: Iterable[str]) -> dict[str, files.FileState]:
        """Return file metadata for each table path, used to detect overwrites and appends."""
        return {
            path: files.get_file_state(self.spark, path)
            for path in map(self.path, names)
        }
