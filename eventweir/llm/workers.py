"""Distribute code and models to the executors' Python workers."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

from pyspark import Broadcast
from pyspark.sql import SparkSession

from eventweir.sources.files import TemporaryFolder
from eventweir.sources.scratch import get_scratch_root

Model = TypeVar("Model")

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARCHIVE_NAME = "eventweir-workers.zip"
_prepared_sessions: weakref.WeakSet = weakref.WeakSet()
_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed, and limit the Arrow batch size.

    Each batch is copied several times off-heap when it is transferred to Python, so batches are
    limited to 2 MB unless the session already configures a size.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "2m")
    sc = spark.sparkContext
    with _lock:
        if sc in _prepared_sessions:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_modules(archive, resources.files("eventweir"), "eventweir")
        temp_dir = TemporaryFolder(spark, get_scratch_root(spark), "eventweir-code")
        temp_dir.publish(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(f"{temp_dir.path}/{_ARCHIVE_NAME}")
        _prepared_sessions.add(sc)


def share(spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a model and distribute the code it needs. The model's size must not depend on the data."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(model)


def _add_modules(archive: zipfile.ZipFile, package: Traversable, path: str) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{path}/{entry.name}", entry.read_bytes())
