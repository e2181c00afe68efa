"""Distribute this package to executors so that Python workers can import it."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from starmart.scratch import work_folder
from starmart.sources import files

_PACKAGE = Path(__file__).parent

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to executors via shared storage, once per application.

    Skipped if the package was loaded from an archive, as ``--py-files`` already distributed it.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{work_folder(spark, _PACKAGE.name)}.zip"
    files.create_file(spark, zip_path, zip_buffer.getvalue())
    file_system, hadoop_path = files.resolve_hadoop_path(spark, zip_path)
    sc.addPyFile(file_system.makeQualified(hadoop_path).toString())
    _shipped_contexts.add(sc)
