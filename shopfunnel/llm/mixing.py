"""Weigh documents so that a corpus reaches target shares of its domains.

A classifier learned from labelled documents says how far each document belongs to each
domain. Projected gradient steps then find a rate of use for every document, none negative,
so that the tokens expected from each domain match its target.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfunnel.llm.batches import with_text_columns
from shopfunnel.llm.samples import labelled_sample
from shopfunnel.session import written

#: Labelled documents of each domain that the classifier is fitted on, at most.
SAMPLE_EACH = 5000


def byte_shares(texts: list[bytes]) -> np.ndarray:
    """Root share of each byte value in each text."""
    counts = np.array([np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts], np.float64)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


class DomainModel:
    """Softmax regression on byte shares."""

    def __init__(self, domains: list[str], weights: np.ndarray):
        self.domains, self.weights = domains, weights

    def posteriors(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.weights[:-1] + self.weights[-1]
        p = np.exp(z - z.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)


def fit_domains(docs: DataFrame, labels: DataFrame, domains: list[str], sample_each: int = SAMPLE_EACH, steps: int = 500) -> DomainModel:
    """Learn ``domains`` from ``labels`` (``doc_id``, ``label``), at most ``sample_each`` documents of each.

    A domain without labelled documents is never predicted; without any labels all are equally
    likely.
    """
    sample, total = labelled_sample(docs, labels.where(F.col("label").isin(domains)), sample_each)
    rows = with_text_columns(sample, lambda texts: [[r.tobytes() for r in byte_shares(texts)]], "shares binary", ["label"]).collect()
    model = DomainModel(domains, np.zeros((257, len(domains))))
    if not rows:
        return model
    x = np.array([np.frombuffer(r.shares) for r in rows])
    y = np.array([[r.label == d for d in domains] for r in rows], float)
    weight = (y @ [total.get(d, 0) / max(n, 1) for d, n in zip(domains, y.sum(axis=0), strict=True)])[:, None]
    weight /= weight.sum()
    model.weights[-1] = [0 if total.get(d) else -50 for d in domains]
    last = model.weights
    for k in range(steps):
        ahead = model.weights + k / (k + 3) * (model.weights - last)
        error = weight * (DomainModel(domains, ahead).posteriors(x) - y)
        last, model.weights = model.weights, ahead - np.vstack([x.T @ error, error.sum(axis=0)]) - 1e-5 * ahead
    return model


def mixing_rates(
    docs: DataFrame, model: DomainModel, targets: dict[str, float], keep: list[str] | None = None, steps: int = 40, tolerance: float = 1e-4
) -> DataFrame:
    """``docs`` with how often to use each document, so that domains reach their target shares.

    Adds ``n_tokens`` (words between white space), ``posteriors`` (the share of each of
    ``model.domains``, in that order) and ``rate``: 1 means once, 0 never. The rates keep the
    corpus at its size in tokens and stay as near to 1 as the targets allow. ``targets`` gives
    each domain's share; they are scaled to sum to 1. A target that no document can serve is
    met as nearly as possible, with a warning. Null and empty texts have no tokens. Input columns with these
    names are replaced.

    Gradient steps run on the workers; each sends one sum per domain to the driver.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[bytes]) -> list:
        return [[len(t.split()) for t in texts], list(sent.value.posteriors(byte_shares(texts)))]

    scored = written(with_text_columns(docs, compute, "n_tokens long, posteriors array<double>", keep), "mixing")
    shares = [F.col("posteriors")[k] for k in range(len(model.domains))]

    def tokens(rate) -> np.ndarray:
        row = scored.agg(*(F.coalesce(F.sum(F.col("n_tokens") * rate * p), F.lit(0.0)) for p in shares)).first()
        return np.array(row, float)

    rate = F.lit(1.0)
    now = before = tokens(rate)
    total = max(before.sum(), 1.0)
    wanted = np.array([targets.get(d, 0.0) for d in model.domains])
    wanted = wanted / max(wanted.sum(), 1e-12) * total
    for _ in range(steps):
        # Each domain's miss relative to its size makes a full step safe.
        miss = (now - wanted) / np.maximum(before, 1e-9 * total)
        if np.abs(now - wanted).max() <= tolerance * total:
            break
        step = sum((p * float(m) for p, m in zip(shares, miss, strict=True)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - step)
        now = tokens(rate)
    if (miss := np.abs(now - wanted).max() / total) > tolerance:
        warnings.warn(f"domains miss their target shares by up to {miss:.2%} of all tokens", stacklevel=2)
    return scored.withColumn("rate", rate)
