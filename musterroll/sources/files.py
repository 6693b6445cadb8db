"""Utilities for paths and small files on any Hadoop-compatible file system."""

from typing import NamedTuple
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class FileState(NamedTuple):
    """File or folder metadata for change detection. ``changed`` is the modification time in epoch milliseconds."""

    size: int
    files: int
    changed: int


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    file_system, target_path = resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only on folders created by the current run."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def get_file_state(spark: SparkSession, path: str) -> FileState:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return FileState(
        summary.getLength(),
        summary.getFileCount(),
        file_system.getFileStatus(hadoop_path).getModificationTime(),
    )


def footer_has_columns(rows: DataFrame) -> bool:
    """Return whether the first input file's Parquet footer has all the DataFrame's columns. Triggers no Spark job."""
    spark = rows.sparkSession
    paths = rows._jdf.inputFiles()
    if not len(paths):
        return False
    file_system, hadoop_path = resolve_hadoop_path(spark, unquote(paths[0]))
    footer = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
        file_system.getConf(), hadoop_path
    )
    return all(map(footer.getFileMetaData().getSchema().containsField, rows.columns))


def write(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
