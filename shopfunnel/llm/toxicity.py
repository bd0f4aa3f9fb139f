"""Score texts for toxicity with a linear classifier on character n-grams.

Each n-gram counts once per text, scaled by its naive Bayes log-count ratio: how much more
often toxic texts hold it than clean ones. A logistic model then weighs the scaled n-grams.
Character n-grams also catch insults inside inflected or compound words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfunnel.llm.batches import text_blocks, text_bytes, with_text_columns
from shopfunnel.llm.ngrams import Characters
from shopfunnel.llm.samples import labelled_sample

ORDERS, BITS = (4, 5), 22
#: N-grams that the model weighs, the most telling ones.
FEATURES = 2048
#: Labelled texts of each class that the model is fitted on, at most.
SAMPLE_EACH = 5000


class ToxicityModel:
    """Weights of the chosen n-grams, their log-count ratios included."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, intercept: float):
        self.buckets, self.weights, self.intercept = buckets, weights, intercept

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "places"}

    @cached_property
    def places(self) -> np.ndarray:
        return feature_places(self.buckets)

    def score(self, texts: list[bytes]) -> np.ndarray:
        text, feature = present(texts, self.places)
        total = np.bincount(text, self.weights[feature], len(texts)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def feature_places(buckets: np.ndarray) -> np.ndarray:
    """For each bucket its feature's number from 1, or 0."""
    places = np.zeros(1 << BITS, np.uint16)
    places[buckets] = np.arange(1, len(buckets) + 1)
    return places


def present(texts: list[bytes], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of a text and a feature that it holds, once."""
    chars, pairs = Characters(texts, max(ORDERS)), []
    for found in chars.buckets(ORDERS, BITS):
        feature = places[found]
        at = np.flatnonzero(feature)
        pairs.append(chars.owners(at) << 16 | (feature[at] - 1))
    both = np.unique(np.concatenate(pairs))
    both = both[both >= 0]
    return both >> 16, both & 0xFFFF


def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class that hold each n-gram, summed over a task's rows."""
    seen = np.zeros((2, 1 << BITS), np.int32)
    for batch in batches:
        for part in text_blocks(batch):
            toxic = np.array(part.column("label").to_pylist())
            chars = Characters(text_bytes(part), max(ORDERS))
            owner = np.repeat(np.arange(len(toxic)), np.diff(chars.starts, append=len(chars.codes) - max(ORDERS)))
            for found in chars.buckets(ORDERS, BITS):
                pairs = np.unique(owner << BITS | found[chars.starts[0] :])
                np.add.at(seen, (toxic[pairs >> BITS], pairs & ((1 << BITS) - 1)), 1)
    held = np.flatnonzero(seen.any(axis=0))
    for k in range(0, len(held), 100_000):
        some = held[k : k + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[0, some]), pa.array(seen[1, some])], names=["bucket", "clean", "toxic"])


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model with a squared penalty, by Nesterov steps."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weight = (weight / weight.sum()).astype(np.float32)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(15):
        v = (weight * (x @ v)) @ x
        v /= (top := float(np.linalg.norm(v)))
    rate = 1 / (0.3 * top + penalty)
    w = last = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        ahead = w + k / (k + 3) * (w - last)
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        last, w = w, (ahead - rate * ((weight * (p - y)) @ x + penalty * ahead)).astype(np.float32)
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, training: Column | None = None, sample_each: int = SAMPLE_EACH) -> ToxicityModel:
    """Learn from the texts that ``labels.toxic`` marks 0 or 1 and for which ``training`` (a condition on ``doc_id``) holds.

    At most ``sample_each`` texts of each class are used, picked by a hash of ``doc_id``. Null
    labels are left out; of several labels for one document the largest counts. If either
    class has no text, the model gives every text the share of toxic labels.
    """
    known = labels.where("toxic in (0, 1)" if training is None else training & F.col("toxic").isin(0, 1))
    sample, total = labelled_sample(docs, known.select("doc_id", F.col("toxic").cast("int").alias("label")), sample_each)
    if len(total) < 2:
        share = 1 - 1e-3 if total.get(1) else 1e-3
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    sample.persist()
    size = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    clean, toxic = max(size.get(0, 0), 1), max(size.get(1, 0), 1)
    counts = sample.mapInArrow(count_buckets, "bucket long, clean int, toxic int").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    apart = F.pow(F.col("toxic") / toxic - F.col("clean") / clean, 2) / (F.col("toxic") + F.col("clean"))
    best = counts.where("clean + toxic >= 3").orderBy(apart.desc(), "bucket").limit(FEATURES).toPandas()
    ratio = np.log((best.toxic.to_numpy() + 1) / (toxic + 2)) - np.log((best.clean.to_numpy() + 1) / (clean + 2))

    buckets = best.bucket.to_numpy()

    def features(texts: list[bytes]) -> list[list[bytes]]:
        text, feature = present(texts, feature_places(buckets))
        cut = np.searchsorted(text, np.arange(1, len(texts)))
        return [[f.astype(np.uint16).tobytes() for f in np.split(feature, cut)]]

    rows = with_text_columns(sample, features, "held binary", ["label"]).collect()
    sample.unpersist()
    x = np.zeros((len(rows), len(buckets)), np.float32)
    for i, r in enumerate(rows):
        held = np.frombuffer(r.held, np.uint16)
        x[i, held] = ratio[held]
    y = np.array([r.label for r in rows], np.float32)
    weights, intercept = fit_logistic(x, y, np.where(y == 1, total[1] / toxic, total[0] / clean))
    return ToxicityModel(buckets, weights * ratio, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, for each whole text; a null text is scored as empty.

    An input column named ``score`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, lambda texts: [sent.value.score(texts)], "score double", keep)
