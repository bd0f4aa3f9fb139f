"""Group near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints within a few bits of each other are found by joining a binary trie with itself:
pairs of nodes go down together, the bits in which they differ add up, and a pair beyond the
limit is dropped with everything below it. To spread the work, fingerprints are first dealt
out by blocks of bits: two within the limit agree in enough blocks to meet at least once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfunnel.llm.batches import with_text_columns
from shopfunnel.operators.links import components
from shopfunnel.session import written

#: Node pairs carried at once, and leaf pairs below which two nodes are compared directly.
FRONTIER, DIRECT = 200_000, 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number.

    A bit is 1 if it is set in over half of the shingles' hashes, repeats included. Words lie
    between white space, A-Z lower-cased; a shorter text is one shingle; one without words is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[size - 1 :].tolist(), strict=True)], ">u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def add_fingerprint(docs: DataFrame, shingle: int, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``fingerprint`` (long); a null text has that of an empty one."""
    return with_text_columns(docs, lambda texts: [[fingerprint(t, shingle) for t in texts]], "fingerprint long", keep)


def masks(count: int, radius: int) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` bits agree under at least one.

    64 bits are cut into blocks, of which ``radius`` at most can differ; each mask holds the
    others' bits. More fingerprints get more blocks, hence longer masks, so that few
    fingerprints agree by chance.
    """
    blocks = radius + 1
    while blocks < 64 and 64 * (blocks - radius) / blocks < log2(max(count, 2)) - 6 and comb(blocks + 1, radius) <= 500:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(some) for some in combinations(parts, blocks - radius)]


class Groups:
    """Numbers joined into groups; each group is named by its smallest number."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = self.root[a], self.root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(self.root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def trie_join(prints: np.ndarray, group: np.ndarray, radius: int) -> np.ndarray:
    """For each row the smallest row it is linked to, through rows of its ``group`` within ``radius`` bits.

    Rows are sorted by group and fingerprint, so a trie node is a run of rows. Rows that follow
    each other within the limit are linked first; a pair of nodes that lies within such a run
    has nothing to add and is dropped too.
    """
    found = Groups(len(prints))
    if len(prints) < 2:
        return found.root
    near = (group[1:] == group[:-1]) & (np.bitwise_count(prints[1:] ^ prints[:-1]) <= radius)
    found.join(np.flatnonzero(near), np.flatnonzero(near) + 1)
    run = np.concatenate([[0], np.cumsum(~near)])

    edges = np.flatnonzero(np.diff(group, prepend=group[0] - 1, append=group[-1] + 1))
    nodes = np.stack([edges[:-1], edges[1:], edges[:-1], edges[1:], np.zeros(len(edges) - 1, np.int64)])
    waiting = [(63, nodes)]
    while waiting:
        bit, pairs = waiting.pop()
        pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3])]
        pairs = pairs[:, run[pairs[0]] != run[pairs[3] - 1]]
        if pairs.shape[1] > FRONTIER:
            waiting += [(bit, part) for part in np.array_split(pairs, pairs.shape[1] // FRONTIER + 1, axis=1)]
            continue
        a, a_end, b, b_end, differ = pairs
        small = ((a_end - a) * (b_end - b) <= DIRECT) | (bit < 0)
        link_leaves(prints, pairs[:, small], radius, found)
        a, a_end, b, b_end, differ = pairs[:, ~small]
        if not len(a):
            continue
        ones = np.concatenate([[0], np.cumsum(prints >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
        a_cut, b_cut = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        across = differ < radius
        twice = across & (a != b)
        waiting.append(
            (
                bit - 1,
                np.hstack(
                    [
                        np.stack([a, a_cut, b, b_cut, differ]),
                        np.stack([a_cut, a_end, b_cut, b_end, differ]),
                        np.stack([a, a_cut, b_cut, b_end, differ + 1])[:, across],
                        np.stack([a_cut, a_end, b, b_cut, differ + 1])[:, twice],
                    ]
                ),
            )
        )
    return found.root


def link_leaves(prints: np.ndarray, pairs: np.ndarray, radius: int, found: Groups) -> None:
    """Compare every fingerprint below one node of a pair with every one below the other."""
    for k in range(0, pairs.shape[1], FRONTIER // 4):
        a, a_end, b, b_end, _ = pairs[:, k : k + FRONTIER // 4]
        width = b_end - b
        count = (a_end - a) * width
        which = np.repeat(np.arange(len(a)), count)
        at = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        left, right = a[which] + at // width[which], b[which] + at % width[which]
        near = np.bitwise_count(prints[left] ^ prints[right]) <= radius
        found.join(left[near], right[near])


def linked(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a`` > ``b``, ids) that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has each ``fingerprint`` once, with an ``id``. A group of close fingerprints
    yields a chain or star of links, not all its pairs.
    """
    count = prints.count()
    keys = masks(count, radius)
    signed = [m - (1 << 64) * (m >> 63) for m in keys]
    dealt = prints.select("id", "fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("mask", "key"))
    parts = max(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), count * len(keys) // 2_000_000)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := list(batches)):
            return
        ids, bits, mask, key = (c.to_numpy() for c in pa.Table.from_batches(held).columns)
        order = np.lexsort((bits.view(np.uint64), key, mask))
        ids, bits, mask, key = ids[order], bits[order].view(np.uint64), mask[order], key[order]
        group = np.cumsum(np.concatenate([[0], (np.diff(mask) != 0) | (key[1:] != key[:-1])])[: len(key)])
        root = trie_join(bits, group, radius)
        at = np.flatnonzero(root != np.arange(len(root)))
        a, b = ids[at], ids[root[at]]
        yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])

    return dealt.repartition(parts, "mask", "key").mapInArrow(join, "a long, b long").where("a != b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of each document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` reachable over links. Null and empty texts have
    the fingerprint zero and link like any other. Equal texts share a fingerprint, which is
    looked up once. A document without a ``doc_id`` takes part but names no group.
    """
    prints = written(add_fingerprint(docs, shingle, ["doc_id"]), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    found = components(linked(first.where("id is not null"), radius))
    of = first.join(found, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(of, "fingerprint").select("doc_id", "fingerprint", "component_id")
