"""Where jobs keep the tables they write.

Stored layers live under a shared folder that every executor can reach. The
library takes it from the session's ``spark.checkpoint.dir``, the folder the
cluster already names for lineage cuts, and never falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
        )
    return folder


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    return posixpath.join(shared_root(spark), "pricetide", job, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new run folder and read it back, so that its branches don't compute it again.

    Parquet takes a small part of the space that a checkpoint of the same rows does.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each write inside the block as soon as that write has ended.

    Otherwise they stay until the driver's garbage collector finds them unused, so a run of many
    writes needs disk for all of its shuffles at once. A DataFrame made inside the block shuffles
    again each time it is read.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
