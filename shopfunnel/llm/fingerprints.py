"""SimHash fingerprints of documents, with Spark's own functions only.

Every pair of neighbouring words is a term. Its hash votes for or against each of 128 bits,
with a weight that grows with the term's length, since long terms say more about a text. To
find close fingerprints, four tables hold them by one block of 32 bits each. Two that differ in
few bits differ in fewer still in one of the blocks, so each table is asked for a fingerprint's
own block and for those with that many bits flipped.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vote counters share a 64-bit sum in pairs, 32 bits each.
PAIRED = (1 << 32) + 1
BITS, BLOCKS = 128, 4
#: Copies of a text with a word changed differ in about 8 bits at 100 words, and in fewer if longer.
NEAR_BITS = 10
#: Beyond this radius more than three bits of a block would have to be flipped: 41,449 keys for each block.
MAX_RADIUS = 15


def terms(text: Column) -> Column:
    """(hash, weight) of each word with its successor, and of the last word alone."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def term(a: Column, b: Column) -> Column:
        size = F.octet_length(a) + F.coalesce(F.octet_length(b), F.lit(0))
        return F.struct(F.xxhash64(a, b).alias("h"), F.least(F.lit(4), F.shiftright(size, 2) + 1).cast("long").alias("w"))

    return F.zip_with(words, F.slice(words, 2, 1 << 30), term)


def add_fingerprints(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per ``keys`` with ``fp0`` and ``fp1``, the two halves of its text's fingerprint.

    A text that is null or has no word has the fingerprint zero. ``keys`` must tell rows apart.
    """
    votes = docs.select(*keys, F.explode_outer(terms(F.col(text))).alias("t")).select(*keys, "t.h", "t.w", F.xxhash64("t.h").alias("g"))
    sums = [F.sum(F.shiftrightunsigned(F.col(h), k).bitwiseAND(F.lit(PAIRED)) * F.col("w")).alias(f"{h}{k}") for h in "hg" for k in range(32)]
    counted = votes.groupBy(*keys).agg(F.sum("w").alias("all"), *sums)

    def half(h: str) -> Column:
        ones = []
        for k in range(32):
            low, high = F.col(f"{h}{k}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(F.col(f"{h}{k}"), 32)
            ones += [F.when(low * 2 > F.col("all"), F.lit(1 << k)).otherwise(F.lit(0)), F.when(high * 2 > F.col("all"), F.lit((1 << k + 32) - (1 << 64) * (k == 31))).otherwise(F.lit(0))]
        return reduce(Column.bitwiseOR, (x.cast("long") for x in ones))

    return counted.select(*keys, half("h").alias("fp0"), half("g").alias("fp1"))


def as_text(fp0: Column, fp1: Column) -> Column:
    return F.lower(F.concat(*(F.lpad(F.hex(x), 16, "0") for x in (fp0, fp1))))


def differing_bits(a0: Column, a1: Column, b0: Column, b1: Column) -> Column:
    return F.bit_count(a0.bitwiseXOR(b0)) + F.bit_count(a1.bitwiseXOR(b1))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of different fingerprints within ``radius`` (at most ``MAX_RADIUS``) differing bits.

    Both tables have ``fp0`` and ``fp1``, each fingerprint once. Returns ``fp0``, ``fp1`` of
    the query with ``near0``, ``near1`` and ``bits``. Every pair comes out once: from the first
    table in which it meets. ``queries`` should be the smaller table, since its blocks are
    looked up with bits flipped.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be from 0 to {MAX_RADIUS}")
    # If every block differed in more bits than it may, the sum would exceed the radius.
    allowed = [(radius + 1 + k) // BLOCKS - 1 for k in range(BLOCKS)]

    def blocks(a: str, b: str) -> list[Column]:
        return [f(F.col(x)) for x in (a, b) for f in (lambda c: c.bitwiseAND(F.lit((1 << 32) - 1)), lambda c: F.shiftrightunsigned(c, 32))]

    def flips(most: int) -> Column:
        """Every number of 32 bits with up to ``most`` of them set."""
        found = [sum(1 << k for k in bits) for n in range(most + 1) for bits in combinations(range(32), n)]
        return F.split(F.lit(",".join(map(str, found))), ",").cast("array<bigint>")

    def tables(df: DataFrame, a: str, b: str, flipped: list[int]) -> DataFrame:
        def keys(k: int, value: Column) -> Column:
            return F.transform(flips(flipped[k]), lambda m: F.struct(F.lit(k).alias("block"), value.bitwiseXOR(m).alias("value")))

        found = F.concat(*(keys(k, v) for k, v in enumerate(blocks(a, b)) if allowed[k] >= 0))
        return df.select(F.col("fp0").alias(a), F.col("fp1").alias(b)).select(a, b, F.explode(found).alias("key")).select(a, b, "key.block", "key.value")

    left, right = tables(queries, "fp0", "fp1", allowed), tables(fingerprints, "near0", "near1", [0] * BLOCKS)
    bits = differing_bits(F.col("fp0"), F.col("fp1"), F.col("near0"), F.col("near1"))
    meet = [F.bit_count(a.bitwiseXOR(b)) <= most for a, b, most in zip(blocks("fp0", "fp1"), blocks("near0", "near1"), allowed, strict=True)]
    first = reduce(lambda rest, k: F.when(meet[k], F.lit(k)).otherwise(rest), reversed(range(BLOCKS)), F.lit(-1))
    on = (left.block == right.block) & (left.value == right.value) & bits.between(1, radius) & (first == left.block)
    # Either side grows with the documents, however small Spark takes it to be before the keys are laid out.
    return left.hint("merge").join(right.hint("merge"), on).select("fp0", "fp1", "near0", "near1", bits.alias("bits"))
