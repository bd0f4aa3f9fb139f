"""Group near-duplicate documents by the overlap of their word shingles, found with MinHash.

Two small collections of keys are made per document, each key from a few minhashes. A table
for every pair of keys, one from either collection, holds documents that agree in both. So a
hundred tables cost the minhashes of twenty keys. Documents that meet in a table are compared
on their full sets of shingles.

A group of near copies meets in nearly every table. Instead of comparing all its pairs, every
table's key names a centre, the member that meets most others, and all who have the same centre
are compared with it. What this links is one group already. Only those it leaves outside are
compared with the centre's other followers, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfunnel.llm.batches import with_text_columns
from shopfunnel.operators.links import components
from shopfunnel.session import written

#: Keys in each of the two collections, and minhashes in a key. Of pairs with a similarity of
#: 0.8 this misses one in 600, of closer ones far fewer.
KEYS, ROWS = 10, 3
#: Shingles whose minhashes are taken at once.
CHUNK = 1 << 14
#: Shingles on each side of a block of comparisons, about.
BLOCK = 1 << 19
#: Bits that mark which sets are to be compared, in 8 MB at any number of documents. Sets marked by
#: chance are dropped by a join.
MARKS = 1 << 26

_random = np.random.default_rng(1)
FACTORS = _random.integers(0, 1 << 63, (2 * KEYS * ROWS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 1 << 63, (2 * KEYS * ROWS, 1), np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, shingle: int) -> np.ndarray:
    """Hashes of a text's distinct word shingles, in order.

    Words lie between white space, A-Z lower-cased. A text of fewer words is one shingle; one
    without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    digest, size = xxhash.xxh64_intdigest, min(shingle, len(words))
    hashes = np.fromiter(map(digest, words), np.uint64, len(words))
    count = len(words) - size + 1
    out = np.full(count, size, np.uint64)
    for k in range(size):
        out = (out ^ hashes[k : k + count]) * MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys of both collections, one row each."""
    least = np.full((len(FACTORS), 1), ~np.uint64(0))
    for k in range(0, len(shingles), CHUNK):
        least = np.minimum(least, (FACTORS * shingles[k : k + CHUNK] + OFFSETS).min(axis=1, keepdims=True))
    keys = np.repeat(np.arange(2 * KEYS, dtype=np.uint64), ROWS).reshape(-1, ROWS)[:, 0]
    for column in least.reshape(-1, ROWS).T:
        keys = (keys ^ column) * MIX
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64).reshape(2, KEYS)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document.

    Documents are linked if they share at least ``percent`` per cent of the shingles that
    either has; ``component_id`` is the smallest ``doc_id`` reachable over links. Null texts and
    texts without words have no shingles and stay alone. Repeated texts count as one, so any
    number of copies costs no more than a row each. ``doc_id`` may repeat or be null: a group
    without any id has a null ``component_id``.
    """

    def sign(texts: list[bytes]) -> list:
        sets = [shingle_set(t, shingle) for t in texts]
        keys = [band_keys(s) for s in sets]
        return [[len(s) for s in sets], [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], [k[0] for k in keys], [k[1] for k in keys]]

    signed = written(with_text_columns(docs, sign, "n_shingles long, digest binary, left array<long>, right array<long>", ["doc_id"]), "minhashes")
    first = F.any_value(F.struct("n_shingles", "left", "right")).alias("s")
    sets = written(signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), first).select("digest", "doc_id", "s.*", F.monotonically_increasing_id().alias("set")), "sets")
    # A smaller set can only be near a larger one if a single shingle more is few enough.
    able = sets.where(F.col("n_shingles") * (100 - percent) >= percent)
    groups = components(links(followers(able), docs, shingle, percent))

    of = sets.join(groups, F.col("digest") == F.col("id"), "left").select("digest", "doc_id", F.coalesce("component", "digest").alias("component"))
    names = of.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = of.join(names, "component").select("digest", "component_id")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.join(named, "digest", "left").select("doc_id", "n_shingles", alone.alias("component_id"))


def shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose ``key`` the row before or after has too, of rows sorted by ``key``.

    A task's first and last row stay in any case, since the tasks beside it may hold their keys.
    """
    held, keep = np.zeros((2, 0), np.int64), np.ones(1, bool)
    for batch in batches:
        rows = np.hstack([held, np.stack([batch.column(name).to_numpy() for name in ("key", "set")])])
        if rows.shape[1] == 0:
            continue
        same = rows[0, 1:] == rows[0, :-1]
        keep = np.concatenate([keep[-1:], same])
        keep[:-1] |= same
        key, place = rows[:, :-1][:, keep[:-1]]
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(place)], names=["key", "set"])
        held = rows[:, -1:]
    yield pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[1])], names=["key", "set"])


def followers(sets: DataFrame) -> DataFrame:
    """``centre`` and ``digest`` of all sets that share a table's key with another set.

    The centre of a key is the set that meets most others over all tables. Keys are dealt out
    in order, so that one that very many sets have is shared among tasks.
    """
    left = sets.select("set", F.explode("left").alias("l"), "right")
    keys = left.select("set", "l", F.explode("right").alias("r")).select(F.xxhash64("l", "r").alias("key"), "set")
    beside = keys.repartitionByRange("key", "set").sortWithinPartitions("key").mapInArrow(shared_keys, "key long, set long")
    beside = written(beside, "meetings")
    sizes = written(beside.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "shared-keys")
    met = beside.join(sizes, "key")
    meets = met.groupBy("set").agg(F.sum("size").alias("meets")).join(sets.select("set", "digest"), "set")
    ranked = written(met.join(meets, "set").select("key", "digest", "meets"), "ranked")
    centres = ranked.groupBy("key").agg(F.max(F.struct("meets", "digest"))["digest"].alias("centre"))
    return written(ranked.join(centres, "key").select("centre", "digest").distinct(), "followers")


def links(following: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (``a`` > ``b``, digests) that connect all sets with a common centre which are similar enough."""
    follows = F.col("centre") != F.col("digest")
    met = written(following.groupBy("digest").agg(F.max(follows).alias("follows"), F.max(~follows).alias("leads")), "compared")
    marked = docs.sparkSession.sparkContext.broadcast(marks(met))

    def full(texts: list[bytes]) -> list:
        sets = [shingle_set(t, shingle) for t in texts]
        digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
        places = [int.from_bytes(d[:4]) % MARKS for d in digests]
        return [digests, [s.view(np.int64) if marked.value[p >> 3] >> (p & 7) & 1 else None for s, p in zip(sets, places, strict=True)]]

    sets = with_text_columns(docs, full, "digest binary, shingles array<long>", []).where("shingles is not null").join(met.select("digest"), "digest", "left_semi")
    sets = sets.groupBy("digest").agg(F.any_value("shingles").alias("shingles")).join(met, "digest")
    sets = written(sets.withColumn("n", F.size("shingles")), "compared-sets")
    followed, leading = sets.where("follows").select("digest", "shingles", "n"), sets.where("leads")

    pairs = following.where(follows).join(followed.drop("n"), "digest")
    pairs = pairs.join(leading.select(F.col("digest").alias("centre"), F.col("shingles").alias("centre_shingles")), "centre")
    common = F.size(F.array_intersect("shingles", "centre_shingles"))
    near = common * 100 >= (F.size("shingles") + F.size("centre_shingles") - common) * percent
    to_centre = written(pairs.where(near).select(F.greatest("digest", "centre").alias("a"), F.least("digest", "centre").alias("b")).distinct(), "centre-links")

    groups = written(components(to_centre), "groups")
    grouped = following.join(groups, F.col("digest") == F.col("id"), "left").select("centre", "digest", F.coalesce("component", "digest").alias("group"))
    own = groups.select(F.col("id").alias("centre"), F.col("component").alias("centre_group"))
    outside = F.col("group") != F.coalesce("centre_group", "centre")
    grouped = grouped.where("centre != digest").join(own, "centre", "left").select("centre", "digest", "group", outside.alias("outside"))
    return to_centre.union(outside_links(written(grouped, "grouped"), followed, percent)).distinct()


def marks(digests: DataFrame) -> np.ndarray:
    """A bit for each of ``MARKS`` places, set where a digest's first four bytes lead."""
    place = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long") % MARKS + 1
    bits = digests.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(MARKS // 8, np.uint8)
    for r in bits.collect():
        out[(r.part - 1) * len(r.bits) : r.part * len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    return out


def outside_links(grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the followers outside their centre's ``group`` and the centre's other followers.

    Both are cut into blocks, so that a centre with many followers is shared among tasks. Each
    set outside gives one link for each other group that it is near to.
    """
    sized = grouped.join(sets.select("digest", "n"), "digest")
    asking = F.col("outside")
    cuts = sized.groupBy("centre").agg(
        F.count("*").alias("followers"), F.ceil(F.sum(F.when(asking, F.col("n"))) / BLOCK).alias("asking"), F.ceil(F.sum("n") / BLOCK).alias("asked")
    )
    # With two sets at most, the centre has been compared with everyone.
    cut = sized.join(written(cuts.where("followers > 1 and asking > 0").drop("followers"), "blocks"), "centre").join(sets.drop("n"), "digest")
    place = F.pmod(F.xxhash64("digest"), F.lit(1 << 30))
    to_all = F.sequence(F.lit(0).cast("bigint"), F.col("asking") - 1)
    rows = [
        cut.where(asking).select("centre", "digest", "group", "shingles", F.lit(True).alias("asks"), (place % F.col("asking")).alias("row"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("asked") - 1)).alias("column")),
        cut.select("centre", "digest", "group", "shingles", F.lit(False).alias("asks"), F.explode(to_all).alias("row"), (place % F.col("asked")).alias("column")),
    ]

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        a, b = block[block.asks], block[~block.asks]
        i, j = overlapping(list(a.shingles), list(b.shingles), percent)
        found = pd.DataFrame({"a": a.digest.to_numpy()[i], "b": b.digest.to_numpy()[j], "from": a.group.to_numpy()[i], "to": b.group.to_numpy()[j]})
        return found[found["from"] != found["to"]].drop_duplicates(["a", "to"])[["a", "b"]]

    found = rows[0].union(rows[1]).groupBy("centre", "row", "column").applyInPandas(compare, "a binary, b binary")
    return found.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def overlapping(left: list[np.ndarray], right: list[np.ndarray], percent: int, width: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Places (in ``left``, in ``right``) of sets that share ``percent`` per cent of what either has.

    Sets become rows of zeros and ones, a column for each shingle found on both sides, and
    their product counts what they share.
    """
    if not left or not right:
        return np.zeros(0, int), np.zeros(0, int)
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    owners = [np.repeat(np.arange(len(side)), n) for side, n in zip((left, right), sizes, strict=True)]
    shared = np.zeros((len(left), len(right)), np.float32)
    for k in range(0, len(both), width):
        part, held = both[k : k + width], []
        for side, owner in zip((left, right), owners, strict=True):
            values = np.concatenate(side)
            at = np.minimum(np.searchsorted(part, values), len(part) - 1)
            here = part[at] == values
            ones = np.zeros((len(side), len(part)), np.float32)
            ones[owner[here], at[here]] = 1
            held.append(ones)
        shared += held[0] @ held[1].T
    return np.nonzero(shared * 100 >= (sizes[0][:, None] + sizes[1] - shared) * percent)
