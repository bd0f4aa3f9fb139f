"""Versions of a folder's contents, of which readers only see whole ones.

Every version is written into a folder of its own. A log beside them names a version when it
is begun and again when it is complete. Readers take the latest complete one, so a writer that
stops half-way, at any point, leaves them with the version before. Old versions stay until
someone removes them.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "_versions"
LOG_SCHEMA = "version string, at long, complete boolean"


def _note(spark: SparkSession, root: str, version: str, complete: bool) -> None:
    row = spark.createDataFrame([(version, time.time_ns(), complete)], LOG_SCHEMA)
    row.coalesce(1).write.mode("append").json(os.path.join(root, LOG))


def _log(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).json(os.path.join(root, LOG))
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def begin(spark: SparkSession, root: str) -> str:
    """The folder for a new version under ``root``."""
    version = f"version-{uuid.uuid4().hex[:12]}"
    _note(spark, root, version, False)
    return os.path.join(root, version)


def publish(spark: SparkSession, folder: str) -> None:
    """Makes a version that ``begin`` gave the current one."""
    _note(spark, *os.path.split(folder), True)


def current(spark: SparkSession, root: str) -> str:
    """The folder of the latest complete version under ``root``."""
    last = _log(spark, root).where("complete").orderBy(F.desc("at")).first()
    if last is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return os.path.join(root, last.version)


def is_settled(spark: SparkSession, root: str) -> bool:
    """Whether there is a version and the one begun last is complete."""
    last = _log(spark, root).groupBy("version").agg(F.min("at").alias("begun"), F.bool_or("complete").alias("complete")).orderBy(F.desc("begun")).first()
    return last is not None and last.complete
