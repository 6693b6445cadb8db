"""Make this package importable in Spark's Python workers."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from musterroll.scale.staging import scratch_folder
from musterroll.sources import files

_ARCHIVE = "musterroll-workers.zip"
_SHIP_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so that it need not be installed there."""
    with _SHIP_LOCK:
        if any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        file_system, hadoop_path = files.resolve_hadoop_path(
            spark, f"{scratch_folder(spark, 'code')}/{_ARCHIVE}"
        )
        path = file_system.makeQualified(hadoop_path).toString()
        files.write(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
