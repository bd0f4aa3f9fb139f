"""Score texts by how well a language model compresses them: prediction by partial matching.

A trie holds the byte contexts of the training texts and what follows each. A byte is coded
from the longest context in the trie; where it never followed that context, an escape is
coded and the next shorter one takes over, without the bytes already ruled out. The model does
not change while scoring, so the cost of each byte after each context is worked out once.

Every context seen in training counts. The trie in each worker's memory serves the frequent
ones; the costs after all others are a table, which grows with the texts and is joined.

A plain word-frequency score stands beside it for comparison.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfunnel.llm.batches import text_blocks, text_bytes
from shopfunnel.session import written

#: Bytes in the longest context.
ORDER = 5
#: A context is looked up in each worker's memory if it precedes at least one in so many
#: training bytes, so there are at most this many of each length; the costs after rarer ones are joined.
CONTEXT_SHARE = 500_000
#: Words that make up at least one in so many are looked up in each worker's memory, so there
#: are at most this many; the counts of rarer words are joined.
COMMON_SHARE = 1_000_000
#: Distinct words that a task counts before it hands on its sums.
COUNTED_WORDS = 500_000
#: Stands for the end of a text among the word counts.
END = b""
#: Makes a context and its next byte a key that no word equals: two blanks come first.
GRAM_KEY = 0x2020 << 48


def padded(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with ``ORDER`` zeros round each, the places coded, and where each text's begin.

    A text's first zero codes its end; the others only serve as context.
    """
    gap = bytes(ORDER)
    data = np.frombuffer(gap + b"".join(t + gap for t in texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + ORDER)
    coded = np.ones(len(data), bool)
    coded[:ORDER] = False
    coded[(ends[:, None] + np.arange(1, ORDER)).reshape(-1)] = False
    return data, np.flatnonzero(coded), np.cumsum(sizes + 1) - sizes - 1


def count_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each context of ``ORDER`` bytes with the byte after it, as one number, and its count."""
    data, coded, _ = padded(texts)
    return np.unique(grams_at(data, coded), return_counts=True)


def grams_at(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    gram = np.zeros(len(places), np.int64)
    for k in range(ORDER, -1, -1):
        gram = gram << 8 | data[places - k]
    return gram


def count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of byte contexts in a task's ``training`` texts; contexts of the others count 0."""

    def rows(grams, words, counts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(grams, pa.int64()), pa.array(words, pa.binary()), pa.array(counts, pa.int64())], names=["gram", "word", "n"])

    def counted() -> Iterator[pa.RecordBatch]:
        yield rows([None] * len(words), list(words), list(words.values()))
        words.clear()

    words: Counter[bytes] = Counter()
    grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for part in text_blocks(batch):
            texts, training = text_bytes(part), part.column("training").to_pylist()
            learned = [t for t, use in zip(texts, training, strict=True) if use]
            for text in learned:
                words.update(text.lower().split())
            if learned:
                words[END] += len(learned)
            if len(words) > COUNTED_WORDS:
                yield from counted()
            for some, weight in ((learned, 1), ([t for t, use in zip(texts, training, strict=True) if not use], 0)):
                if some:
                    more, n = count_grams(some)
                    every = np.concatenate([grams, more])
                    grams, place = np.unique(every, return_inverse=True)
                    counts = np.bincount(place, np.concatenate([counts, n * weight]), len(grams)).astype(np.int64)
    yield from counted()
    for k in range(0, len(grams), 200_000):
        yield rows(grams[k : k + 200_000], [None] * len(grams[k : k + 200_000]), counts[k : k + 200_000])


class ContextModel:
    """The trie: ``follow`` leads from a context and a byte to the longer context, ``cost`` is log10 of the byte's probability after each of the longest."""

    def __init__(self, order: np.ndarray, context: np.ndarray, byte: np.ndarray, count: np.ndarray):
        """Each row: a context's length, its bytes as a number, a byte that followed it, and how often."""
        seen = np.unique(byte)
        #: Bytes in classes: 0 for all that never occurred.
        self.classes = np.zeros(256, np.uint8 if len(seen) < 256 else np.uint16)
        self.classes[seen] = np.arange(1, len(seen) + 1)
        key = order.astype(np.int64) << 40 | context
        nodes, row = np.unique(np.concatenate([[0], key]), return_inverse=True)
        counts = np.zeros((len(nodes), len(seen) + 1), np.float32)
        counts[row[1:], self.classes[byte]] = count
        depth, bytes_ = nodes >> 40, nodes & ((1 << 40) - 1)

        shorter = np.where(depth > 0, (depth - 1) << 40 | bytes_ & ((1 << 8 * np.maximum(depth - 1, 0)) - 1), 0)
        parent = np.where(depth > 0, (depth - 1) << 40 | bytes_ >> 8, 0)
        suffix = np.searchsorted(nodes, shorter)
        #: Node 0 is the empty context; -1 stands for no context of that length.
        self.longest = int(np.searchsorted(depth, ORDER))
        self.follow = np.full((self.longest + 1, counts.shape[1]), -1, np.int32)
        place = np.minimum(np.searchsorted(nodes, parent), len(nodes) - 1)
        known = (depth > 0) & (nodes[place] == parent)
        self.follow[place[known], self.classes[bytes_[known] & 255]] = np.flatnonzero(known)
        self.follow[:, 0] = -1

        #: Contexts of ``ORDER`` bytes only, from node ``longest`` on; the last row stands for none.
        self.cost = np.full((len(nodes) - self.longest + 1, counts.shape[1]), -np.inf, np.float32)
        per_class = np.ones(counts.shape[1])
        per_class[0] = 256 - len(seen)
        for k in range(self.longest, len(nodes), 4096):
            at = np.arange(k, min(k + 4096, len(nodes)))
            self.cost[at - self.longest] = self.costs(at, counts, suffix, depth, per_class)

    @staticmethod
    def costs(at: np.ndarray, counts: np.ndarray, suffix: np.ndarray, depth: np.ndarray, per_class: np.ndarray) -> np.ndarray:
        """log10 probability of each byte class after the contexts ``at``.

        An escape counts as often as the context has different followers.
        """
        left, chance = np.ones((len(at), 1)), np.zeros((len(at), counts.shape[1]))
        out = np.zeros(chance.shape, bool)
        rest = depth[at] + 1
        for _ in range(ORDER + 1):
            own = np.where(out | (rest[:, None] <= 0), 0, counts[at])
            different = (own > 0).sum(axis=1, keepdims=True)
            total = np.maximum(own.sum(axis=1, keepdims=True) + different, 1)
            chance += left * own / total
            left = np.where(different > 0, left * different / total, left)
            out |= own > 0
            at, rest = suffix[at], rest - 1
        unseen = (~out * per_class).sum(axis=1, keepdims=True)
        return np.log10(np.where(out, chance, left / np.maximum(unseen, 1)))

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """log10 of each text's probability, its end included, over the places whose whole context is in the trie.

        The other places follow as the text's number, context with next byte, and count.
        """
        data, coded, starts = padded(texts)
        symbol = self.classes[data]
        node = np.zeros(len(data), np.int32)
        for _ in range(ORDER):
            node = np.concatenate([[-1], self.follow[node[:-1], symbol[:-1]]])
        node = node[coded]
        outside = node < 0
        sums = np.add.reduceat(np.where(outside, 0.0, self.cost[np.where(outside, -1, node - self.longest), symbol[coded]]), starts)
        owner = np.repeat(np.arange(len(texts)), np.diff(starts, append=len(coded)))[outside]
        gram = grams_at(data, coded[outside])
        order = np.lexsort((gram, owner))
        owner, gram = owner[order], gram[order]
        first = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(gram, prepend=-1) != 0))
        return sums, owner[first], gram[first], np.diff(first, append=len(gram))


def least_count(grams: DataFrame) -> float:
    """How often a context in the trie occurs at least."""
    return (grams.agg(F.sum("n")).first()[0] or 0) / CONTEXT_SHARE


def fit_contexts(grams: DataFrame) -> ContextModel:
    """Build the trie from counts of ``gram`` (context and next byte), ``n``."""
    grams = grams.where("n > 0")
    levels = F.explode(F.array(*(F.struct(F.lit(k).alias("size"), F.col("gram").bitwiseAND(F.lit((1 << 8 * (k + 1)) - 1)).alias("gram")) for k in range(ORDER + 1))))
    followed = grams.select(levels.alias("l"), "n").groupBy("l.size", "l.gram").agg(F.sum("n").alias("n"))
    context = F.shiftright("gram", 8)
    least = least_count(grams)
    frequent = followed.groupBy("size", context.alias("context")).agg(F.sum("n").alias("all")).where(F.col("all") >= least).drop("all")
    rows = followed.select("size", context.alias("context"), F.col("gram").bitwiseAND(F.lit(255)).cast("short").alias("byte"), "n").join(frequent, ["size", "context"]).toArrow()
    return ContextModel(*(rows.column(c).to_numpy() for c in ("size", "context", "byte", "n")))


def gram_costs(gram: np.ndarray, n: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of each gram's last byte after its context, and how often that context occurs.

    ``gram`` ascends and holds all grams with the same last two bytes of context. ``pairs``
    counts each byte (row) with its next (column). What a shorter context gives is carried over
    to the longer one, whose followers are ruled out there.
    """
    row, count = np.arange(256), pairs.sum(axis=0)
    total, different = np.full(256, count.sum()), np.full(256, (count > 0).sum())
    escape = np.where(total > 0, different / np.maximum(total + different, 1), 1.0)
    chance = np.where(count > 0, count / np.maximum(total + different, 1), escape / np.maximum(256 - different, 1))
    for k in range(1, ORDER + 1):
        shorter = row
        if k == 1:
            last = int(gram[0]) >> 8 & 255
            row, own = last << 8 | np.arange(256), pairs[last]
        else:
            row, place = np.unique(gram & (1 << 8 * (k + 1)) - 1, return_inverse=True)
            own = np.bincount(place, n)
        up = np.searchsorted(shorter, row & (1 << 8 * k) - 1)
        up_count, up_total, up_different, up_escape, up_chance = (x[up] for x in (count, total, different, escape, chance))
        _, context = np.unique(row >> 8, return_inverse=True)
        total, different, shared = (np.bincount(context, x)[context] for x in (own, own > 0, np.where(own > 0, up_count, 0)))
        rest = up_different - different
        left = np.maximum(up_total - shared + rest, 1)
        seen = total > 0
        escape = np.where(seen, different / np.maximum(total + different, 1), up_escape)
        again = np.where(up_count > 0, up_count / left, np.where(rest > 0, rest / left, 1) * up_chance / up_escape)
        chance = np.where(own > 0, own / np.maximum(total + different, 1), np.where(seen, escape * again, up_chance))
        count = own
    return np.log10(chance), total


def rare_costs(grams: DataFrame) -> DataFrame:
    """``gram`` and ``cost`` for all grams whose context is not in the trie, seen in training or not."""
    least, pairs = least_count(grams), np.zeros(1 << 16)
    for pair, n in grams.groupBy(F.col("gram").bitwiseAND(F.lit((1 << 16) - 1))).agg(F.sum("n")).collect():
        pairs[pair] = n
    pairs = pairs.reshape(256, 256)

    def compute(table: pa.Table) -> pa.Table:
        table = table.sort_by("gram")
        gram = table.column("gram").to_numpy()
        cost, total = gram_costs(gram, table.column("n").to_numpy(), pairs)
        rare = (total < least) | (total == 0)
        return pa.table({"gram": gram[rare], "cost": cost[rare]})

    ending = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 16) - 1))
    return grams.select("gram", "n").groupBy(ending.alias("ending")).applyInArrow(compute, "gram long, cost double")


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """How probable each whole text is under models learned from the rows for which ``training`` holds.

    Returns one row per document: ``doc_id``, ``n_tokens`` (words between white space with A-Z
    lower-cased, and the end of the text), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (sum of the tokens' log10 frequencies, one added to each
    count) and ``score`` (log10 of the text's probability in the context model). A null text
    is scored as an empty one. Without training texts every byte is equally likely.
    """
    spark = docs.sparkSession
    counted = docs.select("text", F.coalesce(training, F.lit(False)).alias("training")).mapInArrow(count_task, "gram long, word binary, n long")
    counts = written(counted.groupBy("gram", "word").agg(F.sum("n").alias("n")), "counts")
    words = counts.where("word is not null").select("word", "n")
    all_tokens, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = {bytes(r.word): r.n for r in words.where(F.col("n") >= all_tokens / COMMON_SHARE).collect()}
    grams = counts.where("gram is not null").select("gram", "n")
    model = spark.sparkContext.broadcast((fit_contexts(grams), common))
    gram_key = F.unhex(F.hex(F.col("gram").bitwiseOR(F.lit(GRAM_KEY))))
    known_costs = words.select("word", F.col("n").alias("seen"), F.lit(None).cast("double").alias("cost")).union(rare_costs(grams).select(gram_key, F.lit(0).cast("long"), "cost"))
    floor = float(np.log10(all_tokens + different + 1))

    def score_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document, and one for each of its words and contexts that is not common."""
        contexts, known = model.value
        value = {w: float(np.log10(n + 1)) - floor for w, n in known.items()}
        for batch in batches:
            for part in text_blocks(batch):
                texts, rows = text_bytes(part), part.column("row").to_pylist()
                heads, rare = [], []
                for row, text in zip(rows, texts, strict=True):
                    found = Counter(text.lower().split())
                    found[END] = 1
                    base, n_known = 0.0, 0
                    for word, n in found.items():
                        if (v := value.get(word)) is None:
                            rare.append((row, word, n))
                        else:
                            base += n * v
                            n_known += n
                    heads.append((found.total(), n_known, base))
                # No word holds a blank, so these keys meet none, and each document has its own.
                key = [b" %d" % row for row in rows]
                sums, owner, gram, times = contexts.score(texts)
                gram_keys = pa.Array.from_buffers(pa.binary(8), len(gram), [None, pa.py_buffer((gram | GRAM_KEY).astype(">i8"))]).cast(pa.binary())
                size = len(rare) + len(gram)
                none, zeros = pa.nulls(size, pa.int64()), np.zeros(size, np.int64)
                columns = {
                    "row": np.concatenate([np.array(rows + [r for r, _, _ in rare], np.int64), np.array(rows, np.int64)[owner]]),
                    "word": pa.concat_arrays([pa.array(key + [w for _, w, _ in rare], pa.binary()), gram_keys]),
                    "n": np.concatenate([np.array([0] * len(rows) + [n for _, _, n in rare], np.int64), times]),
                    "doc_id": pa.concat_arrays([part.column("doc_id").cast(pa.int64()), none]),
                    "n_tokens": np.concatenate([np.array([a for a, _, _ in heads], np.int64), zeros]),
                    "n_known": np.concatenate([np.array([b for _, b, _ in heads], np.int64), zeros]),
                    "base": np.concatenate([[c for _, _, c in heads], np.zeros(size)]),
                    "score": np.concatenate([sums, np.zeros(size)]),
                }
                yield pa.RecordBatch.from_pydict(columns)

    keyed = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    scored = keyed.mapInArrow(score_task, "row long, word binary, n long, doc_id long, n_tokens long, n_known long, base double, score double")
    joined = scored.join(known_costs, "word", "left")
    seen = F.coalesce("seen", F.lit(0))
    sums = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(seen > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.when(F.col("cost").isNull(), F.col("n") * (F.log10(seen + 1) - floor)).otherwise(0.0)).alias("base_score"),
        F.sum(F.col("score") + F.coalesce(F.col("n") * F.col("cost"), F.lit(0.0))).alias("score"),
    )
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(all_tokens).cast("long").alias("train_tokens"), "base_score", "score")
