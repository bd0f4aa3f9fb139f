"""Run a function over the texts of a table, batch by batch, in Spark's Arrow workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Texts handed over at once hold about this many bytes, so that a batch of long documents
#: needs no more memory than one of short ones.
BLOCK_BYTES = 4 << 20


def text_blocks(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``BLOCK_BYTES`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
    starts = np.flatnonzero(np.diff(block, prepend=-1)) if len(block) else []
    for a, b in zip(starts, [*starts[1:], len(block)], strict=True):
        yield batch.slice(a, b - a)


def text_bytes(batch: pa.RecordBatch, text: str = "text") -> list[bytes]:
    """The UTF-8 bytes of each text; a null text is empty."""
    return [t or b"" for t in batch.column(text).cast(pa.binary()).to_pylist()]


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[list[bytes]], Sequence],
    added: str,
    keep: Sequence[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """``docs`` with columns computed from each row's whole text, without a shuffle.

    ``compute`` gets the UTF-8 texts of some rows (null as empty) and returns one sequence
    per column of the DDL string ``added``. ``keep`` names the input columns to return (all
    by default); an input column named like an added one is replaced.
    """
    fields = StructType.fromDDL(added)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in fields.names]
    source = docs.select(*kept, *([] if text in kept else [text]))
    types = to_arrow_schema(fields).types
    names = [*kept, *fields.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch, text):
                columns = compute(text_bytes(part, text))
                new = [pa.array(v, type=t) for v, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *new], names=names)

    return source.mapInArrow(run, StructType([*(source.schema[c] for c in kept), *fields.fields]))
