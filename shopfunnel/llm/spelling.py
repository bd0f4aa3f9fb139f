"""Group spelling variants: words that differ by one letter from a far more frequent one.

For every place and letter, a bit set holds the words with that letter there. A word is looked
up letter by letter against all words at once: one set keeps those without an error so far,
three more those with one letter replaced, added or missing, for which the place shifts by
one. Two words one letter apart agree in their first half or in their second, so only words
that share a half are held together.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfunnel.llm.batches import text_blocks, text_bytes
from shopfunnel.session import written

#: Different words that a task counts before it hands them on.
HELD = 500_000
#: Words in one set of bit sets. A half shared by more words is cut into several.
BLOCK = 4096


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n``, how often it occurs, of all words of at least ``least_length`` letters.

    Words are unbroken runs of A-Z, a-z and the characters from À to ÿ; A-Z are lower-cased.
    Words with fewer than ``least_count`` occurrences are left out; null texts have none.
    """
    run = re.compile(f"[a-zÀ-ÿ]{{{least_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for part in text_blocks(batch):
                for text in text_bytes(part):
                    seen.update(run.findall(text.lower().decode()))
                if len(seen) > HELD:
                    yield counted(seen)
                    seen.clear()
        yield counted(seen)

    def counted(seen: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class PositionIndex:
    """Bit sets of words by place and letter; bit 0 is the first word."""

    def __init__(self, words: list[str]):
        self.all = (1 << len(words)) - 1
        self.at: list[dict[str, int]] = [{} for _ in range(max(map(len, words), default=0) + 2)]
        self.sized: dict[int, int] = {}
        for k, word in enumerate(words):
            bit = 1 << k
            self.sized[len(word)] = self.sized.get(len(word), 0) | bit
            for place, letter in zip(self.at, word):
                place[letter] = place.get(letter, 0) | bit

    def one_apart(self, word: str, sizes: Iterable[int], unlike: int | None = None) -> int:
        """Words of the given ``sizes`` that are exactly one letter replaced, added or missing from ``word``.

        Those that agree with it in the first ``unlike`` letters are left out.
        """
        at, size = self.at, len(word)
        if size >= len(at):
            return 0
        same, replaced, longer, shorter, agree = self.all, 0, 0, 0, 0
        for k, letter in enumerate(word):
            if k == unlike:
                agree = same
            here, after, before = at[k].get(letter, 0), at[k + 1].get(letter, 0), at[k - 1].get(letter, 0) if k else 0
            same, replaced, longer, shorter = same & here, replaced & here | same, (longer | same) & after, shorter & before | same
            if not (same | replaced | longer | shorter):
                return 0
        found = 0
        for other, kind in ((size, replaced & ~same), (size + 1, longer | same), (size - 1, shorter)):
            if other in sizes:
                found |= kind & self.sized.get(other, 0)
        return found & ~agree


def halves(words: DataFrame) -> DataFrame:
    """``words`` by each half that a word one letter apart may share with them.

    Two words of ``size`` letters, or one of them a letter longer, share the first
    ``size // 2`` letters or else all but so many at the end.
    """
    rows = words.withColumn("size", F.explode(F.array(F.length("word"), F.length("word") - 1))).where("size > 0")
    half = F.floor(F.col("size") / 2).cast("int")
    parts = F.array(F.struct(F.lit(True).alias("front"), F.left("word", half).alias("part")), F.struct(F.lit(False).alias("front"), F.right("word", F.col("size") - half).alias("part")))
    return rows.select("size", F.inline(parts), "word", "n")


def nearest_words(words: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word``, ``n_near`` and ``best`` of every word that has another one letter apart.

    ``words`` has each ``word`` once, with its count ``n``. ``n_near`` is the number of words one
    letter apart and ``best`` (``n``, ``word``) the most frequent of them, the first in
    code-point order if several are.
    """
    key = ["size", "front", "part"]
    held = written(halves(words), "halves")
    large = written(held.groupBy(*key).agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1"), "large-halves")
    cut = held.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("blocks"))
    dealt = cut.select(*key, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"), own.alias("own"), "word", "n")
    order = [*key, "block"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found: list[tuple[str, int, int, str]] = []
        for (size, front, _, number), group in groupby(rows, key=lambda r: r[:4]):
            asked = list(group)
            indexed = sorted((-n, word) for *_, own, word, n in asked if own == number)
            if len(asked) < 2 or not indexed:
                continue
            # The most frequent words come first, so the lowest bit found is the best.
            index = PositionIndex([word for _, word in indexed])
            for *_, word, _ in asked:
                near = index.one_apart(word, (size, size + 1) if len(word) == size else (size,), None if front else size // 2)
                if near:
                    n, best = indexed[(near & -near).bit_length() - 1]
                    found.append((word, near.bit_count(), n, best))
            if len(found) > 10_000:
                yield told(found)
                found = []
        yield told(found)

    def told(found: list[tuple[str, int, int, str]]) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [()] * 4
        types = (pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["word", "near", "less", "best"])

    parts = dealt.repartition(*order).sortWithinPartitions(*order)
    near = parts.mapInArrow(search, "word string, near long, less long, best string")
    best = F.min(F.struct("less", "best"))
    return near.groupBy("word").agg(F.sum("near").alias("n_near"), F.struct((-best["less"]).alias("n"), best["best"].alias("word")).alias("best"))


def spelling_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """Each of ``words`` (``word``, ``n``) with the word that it is taken for a variant of.

    Adds ``form``, the most frequent word one letter apart, if it is at least ``factor`` (2 or
    more) times as frequent, ``form_n`` (its count), ``n_near`` (words one letter apart) and
    ``root``, the word at which the chain of forms ends; a word without a form is its own root.
    Rows must not repeat a word. Other columns are dropped.
    """
    words = written(words.select("word", "n"), "words")
    near = written(nearest_words(words), "near-words")
    accepted = F.col("best.n") >= F.col("n") * factor
    joined = written(
        words.join(near, "word", "left").select(
            "word", "n", F.when(accepted, F.col("best.word")).alias("form"), F.when(accepted, F.col("best.n")).alias("form_n"), F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near")
        ),
        "forms",
    )
    # Counts grow by the factor with every link of a chain, which bounds its length.
    most = words.agg(F.max("n")).first()[0] or 1
    root = joined.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(math.log(most, factor), 1)))):
        onward = root.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        root = written(root.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")), "roots")
    return joined.join(root, "word", "left").select("word", "n", "form", "form_n", "n_near", F.coalesce("root", "word").alias("root"))
