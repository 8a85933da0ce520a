"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that write intermediate tables or run streams need a folder every
executor can reach.  The cluster names it in ``spark.checkpoint.dir``; when
that is unset in a local run a folder under the warehouse directory is used
and registered as the checkpoint directory, so ``DataFrame.checkpoint()``
works the same way in both cases.
"""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

_WORK_SUBDIR = "wirestats-work"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide checkpoint folder, registering one if unset.

    Only a local run may go without ``spark.checkpoint.dir``: elsewhere each
    machine would write to a disk of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors reach")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    base = f"{warehouse.rstrip('/')}/{_WORK_SUBDIR}"
    spark.sparkContext.setCheckpointDir(base)
    return base


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used by iterative jobs so that each round's plan does not grow and lost
    executors do not force recomputation from the raw tables.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Give the session these settings for a while; then it goes back to its own."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that it
    needn't be installed there."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="package-"), os.path.basename(package))
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        _shipped.add(context.applicationId)


def stored(df: DataFrame, name: str, target: str | None = None, *partitions: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of its own and read it back.

    For results that several later steps use: they read files that outlive any
    executor.  The folder goes when the process ends, unless it is a ``target``
    that the caller names, which must not exist yet.
    """
    path = target or scratch_dir(df.sparkSession, name)
    df.write.partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder that is removed when the process ends."""
    path = fresh_dir(spark, name)
    atexit.register(_remove, spark, path)
    return path


def _remove(spark: SparkSession, path: str) -> None:
    try:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jvm.org.apache.hadoop.conf.Configuration()).delete(target, True)
    except (Py4JError, OSError):  # Spark has ended before this process
        pass


__all__ = ["shared_dir", "fresh_dir", "scratch_dir", "cut_lineage", "settings", "ship_package", "stored"]
