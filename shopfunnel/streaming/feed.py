"""The event feed: shard folders read as a stream."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ..sources.schema import EVENT_SCHEMA, narrow_schema


def read_event_feed(
    spark: SparkSession, landing: str, fields: Iterable[str] | None = None, files_per_trigger: int | None = 64
) -> DataFrame:
    """A streaming DataFrame over a landing folder partitioned by ``table_suffix``, or of files with that column.

    Shard files are picked up in arrival order, ``files_per_trigger`` per micro-batch; the
    declared (optionally narrowed) schema is used, never inferred. Late rows simply arrive
    in a later shard.
    """
    schema = EVENT_SCHEMA if fields is None else narrow_schema(list(fields) + ["table_suffix"])
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)
