"""Make this library importable by the Python workers on the executors."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from courtside.filesystem import write_file
from courtside.scaling.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}.zip"


def ship_library(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors, unless ``--py-files`` or an earlier call already did."""
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        path.endswith(f"/{_ARCHIVE_NAME}") for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = f"{create_scratch_folder(spark)}/{_ARCHIVE_NAME}"
    write_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)
