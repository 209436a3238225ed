"""Distribute this library to the executors so that their Python workers can import it."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from rowferry.sources.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).resolve().parent
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and distribute it to the executors, once per application.

    The archive is stored in the shared scratch folder, so executors that start later can fetch it too.
    Does nothing if the library runs from an archive, since ``--py-files`` has already distributed it.
    """
    if spark.sparkContext in _SHIPPED_CONTEXTS or not _PACKAGE_DIR.is_dir():
        return
    folder = create_scratch_folder(spark, "code")
    archive_name = f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    folder.write_bytes(archive_name, _zip_package())
    spark.sparkContext.addPyFile(f"{folder.uri().rstrip('/')}/{archive_name}")
    _SHIPPED_CONTEXTS.add(spark.sparkContext)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
