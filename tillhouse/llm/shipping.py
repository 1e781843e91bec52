"""Make the library importable in the executors' Python workers."""

import io
import threading
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import tillhouse
from tillhouse.runtime.folders import Folder
from tillhouse.runtime.scratch import create_scratch_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Distribute the package source to all current and future executors, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` has already shipped it.
    """
    package_dir = Path(tillhouse.__file__).parent
    with _lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = Folder(spark, create_scratch_folder(spark, "library"))
        path = folder.write_file(f"tillhouse-{uuid.uuid4().hex}.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)
