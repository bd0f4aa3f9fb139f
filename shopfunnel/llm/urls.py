"""Judge page addresses by rules kept as a sorted array of 64-bit digests.

A rule names a host and the start of a path, like ``example.com/news/``. All rules' digests
lie in one sorted file that the workers map into memory, so a list of many million rules
costs each worker only the pages it touches. An address is looked up by every host it
belongs to and every path start of a length that rules have; the stored rule itself settles
whether a digest met by chance.
"""

from __future__ import annotations

import atexit
import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Host, then path, of an address with ``://``.
ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
JUDGED = "host string, path string, rule string, verdict string"


def split_address(url: str | None) -> tuple[str, str]:
    """Host with A-Z lower-cased, and path; both empty without ``://``."""
    m = ADDRESS.search(url or "")
    return (m[1].translate(LOWER), m[2]) if m else ("", "")


def digests(keys: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(k.encode("utf-8", "replace")) for k in keys), np.uint64, len(keys))


def write_index(rules: list[tuple[str, str]], folder: str) -> str:
    """Write rules as sorted digests, offsets, verdicts and full strings; return the name they share."""
    keys = [rule for rule, _ in rules]
    order = np.argsort(found := digests(keys), kind="stable")
    stored = [keys[i].encode() for i in order]
    name = f"rules-{uuid.uuid4().hex}"
    np.save(f"{folder}/{name}.digests.npy", found[order])
    np.save(f"{folder}/{name}.offsets.npy", np.cumsum([0, *map(len, stored)], dtype=np.int64))
    np.save(f"{folder}/{name}.blocks.npy", np.array([rules[i][1] == "block" for i in order], dtype=bool))
    np.save(f"{folder}/{name}.strings.npy", np.frombuffer(b"".join(stored) or b"\0", np.uint8))
    return name


class RuleIndex:
    """The mapped files of ``write_index``."""

    def __init__(self, name: str, find=SparkFiles.get):
        parts = ("digests", "offsets", "blocks", "strings")
        self.digests, self.offsets, self.blocks, self.strings = (np.load(find(f"{name}.{p}.npy"), mmap_mode="r") for p in parts)

    def lookup(self, keys: list[str]) -> np.ndarray:
        """The place of each key's rule, or -1."""
        wanted = digests(keys)
        at = np.searchsorted(self.digests, wanted)
        out = np.full(len(keys), -1)
        for i in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == wanted) if len(self.digests) else ():
            key, k = keys[i].encode("utf-8", "replace"), at[i]
            while k < len(self.digests) and self.digests[k] == wanted[i]:
                if self.strings[self.offsets[k] : self.offsets[k + 1]].tobytes() == key:
                    out[i] = k
                    break
                k += 1
        return out


@lru_cache(maxsize=2)
def opened(name: str) -> RuleIndex:
    return RuleIndex(name)


def candidates(host: str, path: str, lengths: list[int]) -> list[str]:
    """Rules that would fit an address: its host or a parent of it, then the start of its path."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    return [h + path[:n] for h in hosts if h for n in lengths if n <= len(path)]


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], default: str = "allow", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with the verdict on each ``url``.

    ``rules`` are (host and path start, ``allow`` or ``block``). A rule fits its host and all
    subdomains when the address's path starts with the rule's path; the longest fitting rule
    wins; of two equal rules the first counts. Adds ``host``, ``path``, ``rule`` (null if none
    fits) and ``verdict`` (the rule's, or ``default``). A null address, or one without
    ``://``, has an empty host and path, and no rule. Input columns with these names are
    replaced.

    The rule list is held by the driver once to write its files, which Spark then copies to
    each worker.
    """
    context = pages.sparkSession.sparkContext
    rules = list(dict(reversed([(r.partition("/")[0].translate(LOWER) + "/" + r.partition("/")[2], v) for r, v in rules])).items())
    lengths = sorted({len(rule) - rule.index("/") for rule, _ in rules})
    # Spark hands out the files from here for as long as the program runs.
    folder = tempfile.mkdtemp(prefix="rules-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    name = write_index(rules, folder)
    for part in sorted(os.listdir(folder)):
        context.addFile(f"{folder}/{part}")

    fields = StructType.fromDDL(JUDGED)
    kept = [c for c in (pages.columns if keep is None else keep) if c not in fields.names]
    source = pages.select(*kept, F.col("url").alias("__address"))
    types = to_arrow_schema(fields).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = opened(name)
        for batch in batches:
            split = [split_address(u) for u in batch.column("__address").to_pylist()]
            options = [candidates(h, p, lengths) for h, p in split]
            owner = np.repeat(np.arange(len(split)), [len(o) for o in options])
            keys = [k for o in options for k in o]
            at = index.lookup(keys)
            best = [(None, default)] * len(split)
            for i in np.flatnonzero(at >= 0):
                if best[owner[i]][0] is None or len(keys[i]) > len(best[owner[i]][0]):
                    best[owner[i]] = (keys[i], "block" if index.blocks[at[i]] else "allow")
            columns = [[h for h, _ in split], [p for _, p in split], [r for r, _ in best], [v for _, v in best]]
            new = [pa.array(v, type=t) for v, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new], names=[*kept, *fields.names])

    return source.mapInArrow(run, StructType([*(source.schema[c] for c in kept), *fields.fields]))
