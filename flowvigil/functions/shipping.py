"""Make this package's Python code available to Spark's Python workers.

The package is zipped once per application and handed to the executors like any
other Python dependency, so they need no installed copy.
"""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parent.parent
    target = f"{tempfile.mkdtemp(prefix='flowvigil-code-')}/flowvigil"
    context.addPyFile(shutil.make_archive(target, "zip", package.parent, package.name))
    _shipped.add(context.applicationId)
