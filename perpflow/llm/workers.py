"""The package on the executors."""

from __future__ import annotations

import shutil
import tempfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession


@cache
def _archive() -> str:
    package = Path(__file__).resolve().parent.parent
    return shutil.make_archive(f"{tempfile.mkdtemp(prefix='perpflow-')}/perpflow", "zip", package.parent, package.name)


def share_package(spark: SparkSession) -> None:
    """Let the Python workers of this session import the package, also where
    it is installed on the driver only."""
    archive = _archive()
    if not any(name.endswith(f"/{Path(archive).name}") for name in spark.sparkContext.listFiles):
        spark.sparkContext.addPyFile(archive)
