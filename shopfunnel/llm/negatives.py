"""Mine hard negatives: vectors of another label that score just below an anchor's positives.

Rows are filed in a tree. Each node has several split points, and a row goes to the nearest. The
node keeps, for every split point, the range of its distances to the rows below each of the
others. What an anchor looks for lies in a window of scores, which is a ring of distances
around it. A branch whose ranges cannot meet the ring is left out; all others are followed down
to their leaves, where every row is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfunnel.session import written

#: Rows that the split points are chosen from, at most; all rows are filed.
SAMPLE_ROWS = 20_000
FANOUT = 8
#: A node with more rows is split. Questions are sent to most leaves, so a large index splits only
#: nodes with more than one in ``LEAVES`` of its rows: its leaves grow, up to a block, not their number.
LEAF_ROWS, LEAVES = 4096, 64
#: Rows of a leaf and questions in one block, and the questions of it that are compared at once.
BLOCK_ROWS, BLOCK_ASKED, ASKED_AT_ONCE = 32_768, 32_768, 128
#: Shares of a score are given in hundredths.
WHOLE = 100


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors stored as bytes, one row each."""
    held = column.to_pylist()
    return np.frombuffer(b"".join(held), np.float64).reshape(len(held), -1)


def distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    square = (x * x).sum(axis=1)[:, None] + (points * points).sum(axis=1) - 2 * (x @ points.T)
    return np.sqrt(np.maximum(square, 0))


class Node:
    """Split points with what lies below each: another node, or the number of a leaf.

    ``low`` and ``high`` hold the distances from split point i to the rows below j, and in their
    last row the squared lengths of those rows.
    """

    def __init__(self, points: np.ndarray):
        self.points, self.below = points, []
        self.low = np.full((len(points) + 1, len(points)), np.inf)
        self.high = -self.low


class Tree:
    def __init__(self, sample: np.ndarray, rows: int):
        """A tree for ``rows`` rows with split points from ``sample``."""
        self.leaf_rows = max(LEAF_ROWS, min(rows // LEAVES, BLOCK_ROWS))
        self.nodes: list[Node] = []
        self.leaves = 0
        self.scale = rows / max(len(sample), 1)
        self.root = self.grow(sample)

    def grow(self, x: np.ndarray) -> int:
        """The node for ``x``, or minus one less the number of a leaf."""
        points = spread_points(x) if len(x) * self.scale > self.leaf_rows else x[:0]
        if len(points) < 2:
            self.leaves += 1
            return -self.leaves
        node, number = Node(points), len(self.nodes)
        self.nodes.append(node)
        nearest = distances(x, points).argmin(axis=1)
        node.below = [self.grow(x[nearest == j]) for j in range(len(points))]
        return number

    def file(self, x: np.ndarray, learn: bool = False) -> np.ndarray:
        """The leaf of each row; with ``learn`` the nodes' ranges grow to include it."""
        leaf = np.full(len(x), -self.root - 1)
        waiting = [(self.root, np.arange(len(x)))] if self.root >= 0 else []
        while waiting:
            number, rows = waiting.pop()
            node = self.nodes[number]
            apart = distances(x[rows], node.points)
            nearest = apart.argmin(axis=1)
            for j, below in enumerate(node.below):
                here = nearest == j
                if not here.any():
                    continue
                if learn:
                    seen = np.hstack([apart[here], (x[rows[here]] ** 2).sum(axis=1)[:, None]])
                    node.low[:, j] = np.minimum(node.low[:, j], seen.min(axis=0))
                    node.high[:, j] = np.maximum(node.high[:, j], seen.max(axis=0))
                if below < 0:
                    leaf[rows[here]] = -below - 1
                else:
                    waiting.append((below, rows[here]))
        return leaf

    def reach(self, x: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that may hold products with a row of ``x`` from ``least`` to ``most``."""
        if self.root < 0:
            return np.arange(len(x)), np.zeros(len(x), int)
        found, waiting, length = [], [(self.root, np.arange(len(x)))], (x * x).sum(axis=1)
        while waiting:
            number, rows = waiting.pop()
            node = self.nodes[number]
            to = distances(x[rows], node.points)[:, :, None]
            low, high = node.low[:-1], node.high[:-1]
            nearest = np.maximum(np.maximum(to - high, low - to).max(axis=1), 0)
            farthest = (to + high).min(axis=1)
            outer = length[rows, None] + node.high[-1] - 2 * least[rows, None]
            inner = length[rows, None] + node.low[-1] - 2 * most[rows, None]
            # A hair's breadth more, since distances are rounded.
            meets = (nearest**2 <= outer * (1 + 1e-9) + 1e-6) & (farthest**2 * (1 + 1e-9) + 1e-6 >= inner) & (node.low[-1] < np.inf)
            for j, below in enumerate(node.below):
                some = rows[meets[:, j]]
                if below < 0:
                    found.append((some, np.full(len(some), -below - 1)))
                elif len(some):
                    waiting.append((below, some))
        rows, leaves = zip(*found, strict=True)
        return np.concatenate(rows), np.concatenate(leaves)


def spread_points(x: np.ndarray) -> np.ndarray:
    """Up to ``FANOUT`` different rows of ``x`` that lie far apart."""
    some = x[:: max(1, len(x) // (8 * FANOUT))]
    chosen = some[:1]
    while len(some) and len(chosen) < FANOUT:
        apart = distances(some, chosen).min(axis=1)
        if apart.max() < 1e-3:
            break
        chosen = np.vstack([chosen, some[apart.argmax()]])
    return chosen


def whole_numbers(vector: str, scale: int) -> Column:
    """``vector`` with each component times ``scale``, rounded down; null if one is null or not finite."""
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, values)


def best_products(asked: pa.Table, rows: pa.Table, same: bool, most: int) -> pa.Table:
    """For each question the ``most`` rows with the largest products inside its window, ties by smaller id.

    ``same`` looks among rows of the anchor's own label, else among all others.
    """
    rows = rows.sort_by("id")
    ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"])
    asked = asked.sort_by("anchor")
    parts = [asked.slice(k, ASKED_AT_ONCE) for k in range(0, max(asked.num_rows, 1), ASKED_AT_ONCE)]
    return pa.concat_tables([best_of(part, ids, labels, vectors, same, most) for part in parts])


def best_of(asked: pa.Table, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same: bool, most: int) -> pa.Table:
    """``best_products`` for a few questions, among rows in the order of their ids."""
    anchors, first, which = np.unique(asked["anchor"].to_numpy(), return_index=True, return_inverse=True)
    products = matrix(asked["vector"].take(first)) @ vectors.T
    out = []
    for k, (anchor, label, least, top) in enumerate(zip(*(asked[c].to_numpy() for c in ("anchor", "label", "least", "top")), strict=True)):
        score = products[which[k]]
        fits = ((labels == label) == same) & (ids != anchor) & (WHOLE * score >= least) & (WHOLE * score <= top)
        at = np.flatnonzero(fits)
        if len(at) > most:
            at = at[score[at] >= np.partition(score[at], len(at) - most)[len(at) - most]]
        at = at[np.argsort(-score[at], kind="stable")][:most]
        out.append((np.full(len(at), k), ids[at], score[at]))
    k, found, score = (np.concatenate(c) if out else np.zeros(0) for c in (zip(*out, strict=True) if out else [()] * 3))
    k = k.astype(int)
    names = ["anchor", "positive", "positive_score"]
    return pa.table([*(asked[c].take(pa.array(k)) for c in names), pa.array(found.astype(np.int64)), pa.array(score.astype(np.int64))], names=[*names, "id", "score"])


class VectorIndex:
    """Rows (``id``, ``label``, ``vector`` of whole numbers) filed in a tree."""

    def __init__(self, rows: DataFrame, sample_rows: int = SAMPLE_ROWS):
        """Files ``rows``. Split points come from ``sample_rows`` of them, picked by a hash of their ids."""
        pack = F.pandas_udf(lambda vectors: vectors.map(lambda v: np.asarray(v, np.float64).tobytes()), "binary")
        self.spark = rows.sparkSession
        rows = written(rows.select("id", "label", pack("vector").alias("vector")), "vectors")
        count = rows.count()
        sample = rows.orderBy(F.xxhash64("id")).limit(sample_rows).toArrow()
        self.sample = sample
        tree = Tree(matrix(sample["vector"]) if count else np.zeros((0, 1)), count)
        sent = self.spark.sparkContext.broadcast(tree)

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            learning = sent.value
            for batch in batches:
                if batch.num_rows:
                    learning.file(matrix(batch["vector"]), learn=True)
            for k, node in enumerate(learning.nodes):
                i, j = np.nonzero(node.low < np.inf)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), k)), pa.array(i), pa.array(j), pa.array(node.low[i, j]), pa.array(node.high[i, j])], names=["node", "i", "j", "low", "high"])

        found = rows.select("vector").mapInArrow(ranges, "node long, i long, j long, low double, high double")
        for r in found.groupBy("node", "i", "j").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
            tree.nodes[r.node].low[r.i, r.j], tree.nodes[r.node].high[r.i, r.j] = r.low, r.high
        self.tree = self.spark.sparkContext.broadcast(tree)

        def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf = sent.value.file(matrix(batch["vector"])) if batch.num_rows else np.zeros(0, int)
                yield batch.append_column("leaf", pa.array(leaf, pa.int64()))

        filed = written(rows.mapInArrow(file, "id long, label long, vector binary, leaf long"), "filed")
        #: One row per leaf, of which there are never more than rows in the sample: how many blocks
        #: it is cut into. It is sent to the questions and rows, which may be many.
        self.blocks = filed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
        self.rows = filed

    def search(self, asked: DataFrame, same: bool, most: int) -> DataFrame:
        """The ``most`` best rows for each question, as ``best_products`` finds them, with their ``rank``.

        ``asked`` has ``anchor``, its ``label`` and ``vector``, the ``positive`` it is asked for
        with ``positive_score``, and the window from ``least`` to ``top``, in hundredths. Rows
        of the sample narrow each window from below before the tree is searched.
        """
        asked = written(asked, "asked")
        parts = max(1, ceil(asked.count() / BLOCK_ASKED))
        sample = self.spark.sparkContext.broadcast(self.sample)
        tree = self.tree

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(0, batch.num_rows, 1024):
                    part = pa.Table.from_batches([batch.slice(k, 1024)])
                    numbered = part.set_column(part.schema.get_field_index("positive_score"), "positive_score", pa.array(np.arange(part.num_rows)))
                    known = best_products(numbered, sample.value, same, most)
                    question, score = known["positive_score"].to_numpy(), known["score"].to_numpy()
                    least = part["least"].to_numpy().copy()
                    full = np.flatnonzero(np.bincount(question, minlength=len(least)) == most)
                    lowest = np.full(len(least), np.inf)
                    np.minimum.at(lowest, question, score)
                    least[full] = np.maximum(least[full], WHOLE * lowest[full])
                    rows, leaves = tree.value.reach(matrix(part["vector"]), least / WHOLE, part["top"].to_numpy() / WHOLE)
                    sent = part.set_column(part.schema.get_field_index("least"), "least", pa.array(least)).take(pa.array(rows))
                    yield from sent.append_column("leaf", pa.array(leaves, pa.int64())).to_batches()

        columns = "anchor long, label long, vector binary, positive long, positive_score long, least double, top double"
        sent = asked.mapInArrow(route, f"{columns}, leaf long").join(F.broadcast(self.blocks), "leaf")
        sent = sent.withColumns({"block": F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)), "part": F.pmod(F.xxhash64("anchor"), F.lit(parts))}).drop("blocks")
        rows = self.rows.join(F.broadcast(self.blocks), "leaf").withColumns({"block": F.pmod(F.xxhash64("id"), F.col("blocks")), "part": F.explode(F.array(*map(F.lit, range(parts))).cast("array<bigint>"))}).drop("blocks")
        keys = ["leaf", "block", "part"]

        def best(questions: pa.Table, held: pa.Table) -> pa.Table:
            names = ["anchor", "positive", "positive_score", "id", "score"]
            return best_products(questions, held, same, most) if questions.num_rows and held.num_rows else pa.table([pa.array([], pa.int64())] * 5, names=names)

        found = sent.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(best, "anchor long, positive long, positive_score long, id long, score long")
        rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """For each anchor and positive the best rows of other labels that score within a window below the positive.

    ``vectors`` has ``id``, ``label`` and ``vector``, an array of whole numbers; all of one length.
    A score is the inner product with the anchor, which must stay below 2^53; higher ones come
    first, then smaller ids. ``is_anchor`` is a condition on these columns. An anchor's positives
    are the first ``positives`` other rows of its label. A negative scores from ``least`` to
    ``most`` per cent of the positive.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows in which anything is null take no part. Of
    rows that share an id the smallest counts. Other columns are dropped.
    """
    first = F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<bigint>").alias("vector")))
    rows = vectors.where("id is not null and label is not null and vector is not null").groupBy(F.col("id").cast("long").alias("id")).agg(first.alias("r"))
    index = VectorIndex(rows.select("id", "r.*"), sample_rows)
    anchors = index.rows.where(is_anchor).select(F.col("id").alias("anchor"), "label", "vector")

    def window(asked: DataFrame, low: Column, high: Column) -> DataFrame:
        return asked.select("anchor", "label", "vector", "positive", "positive_score", low.cast("double").alias("least"), high.cast("double").alias("top"))

    none = F.lit(0).cast("bigint")
    every = window(anchors.withColumns({"positive": none, "positive_score": none}), F.lit(float("-inf")), F.lit(float("inf")))
    near = index.search(every, True, positives).select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score"))
    score = F.col("positive_score")
    asked = window(anchors.join(near, "anchor"), score * least, score * most)
    return index.search(asked, False, negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
