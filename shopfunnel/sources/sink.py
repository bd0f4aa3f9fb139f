"""JSON Lines sink for reports."""

from __future__ import annotations

from collections.abc import Sequence

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA_FILE = "_schema"


def write_report(df: DataFrame, path: str, order_by: Sequence[str | Column] | None = None, files: int | None = None) -> None:
    """Writes a report as UTF-8 JSON Lines into ``path``, replacing what was there.

    Every column is written, nulls as ``null`` (Spark drops null fields by default), and
    non-ASCII text is kept as text. The files follow the plan's partitions unless ``files``
    asks for a number of them, such as one for a small report; rows are in order within the
    files, and across them if ``files`` is not given, when ``order_by`` is. The report's schema
    is written beside the rows (``_schema``, which readers skip), so an empty report still
    states its columns.
    """
    if files is not None:
        out = df.repartition(files)
        out = out.sortWithinPartitions(*order_by) if order_by else out
    else:
        out = df.orderBy(*order_by) if order_by else df
    (
        out.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .json(path)
    )
    schema = df.sparkSession.range(1).select(F.lit(df.schema.json()))
    schema.coalesce(1).write.mode("overwrite").text(os.path.join(path, SCHEMA_FILE))


def report_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema written beside a report."""
    text = spark.read.text(os.path.join(path, SCHEMA_FILE)).first()[0]
    return T.StructType.fromJson(json.loads(text))


def read_report(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads a written report back with its declared schema (no inference); by default the
    schema written beside it."""
    return spark.read.schema(schema or report_schema(spark, path)).json(path)


def round_trip(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` with ``write_report`` and returns the files read back with its schema."""
    write_report(df, path)
    return read_report(df.sparkSession, path, df.schema)
