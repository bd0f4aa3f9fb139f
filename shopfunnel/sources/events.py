"""Readers for the event export and the small configuration tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import suffix as to_suffix
from .schema import EVENT_SCHEMA, FOCUS_RULES_SCHEMA, PERIOD_REQUESTS_SCHEMA, narrow_schema


def _sfx(d: dt.date | str | None) -> str | None:
    if d is None or isinstance(d, str):
        return d
    return to_suffix(d)


def read_events(
    spark: SparkSession,
    path: str,
    lo: dt.date | str | None = None,
    hi: dt.date | str | None = None,
    fields: Iterable[str] | None = None,
) -> DataFrame:
    """Event rows delivered in shards ``lo`` .. ``hi`` (inclusive), with a declared schema.

    ``path`` is a Parquet file or folder; when the folder is partitioned by ``table_suffix``
    the range prunes whole shard folders, otherwise it is pushed into the Parquet reader as a
    row-group filter. ``fields`` (dotted paths such as ``items.item_name``) narrows the read
    schema so only those nested leaves are decoded; ``table_suffix`` is always kept.
    Dates may be ``datetime.date`` or ``yyyyMMdd`` text. Selection is by shard, not event day.
    """
    schema = EVENT_SCHEMA if fields is None else narrow_schema(list(fields) + ["table_suffix"])
    df = spark.read.schema(schema).parquet(path)
    lo_s, hi_s = _sfx(lo), _sfx(hi)
    if lo_s is not None:
        df = df.where(F.col("table_suffix") >= F.lit(lo_s))
    if hi_s is not None:
        df = df.where(F.col("table_suffix") <= F.lit(hi_s))
    return df


def scan_date_range(spark: SparkSession, path: str, lo: str, hi: str) -> DataFrame:
    """Every event row whose shard lies in [lo, hi], all columns, copies kept; empty if lo > hi."""
    return read_events(spark, path, lo, hi)


def read_focus_rules(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FOCUS_RULES_SCHEMA).parquet(path)


def read_period_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PERIOD_REQUESTS_SCHEMA).parquet(path)
