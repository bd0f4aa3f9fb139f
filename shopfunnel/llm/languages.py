"""Tell languages apart in two steps: the family first, then the languages within it.

Each decision is a vote of one-versus-one linear support vector machines on the shares of
hashed character n-grams.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfunnel.llm.batches import with_text_columns
from shopfunnel.llm.ngrams import Characters

#: Language codes by family. A code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is fy af lb",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bg mk",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz",
    "indo-aryan": "hi bn mr ur pa gu",
    "sinitic": "zh yue",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
ORDERS, BITS = (1, 2, 3), 12
UNDETERMINED = "und"
#: Largest number of texts that one model is fitted on, over all languages.
SAMPLE_ROWS = 4000

Pair = tuple[str, str]


def shares(texts: list[bytes]) -> np.ndarray:
    """Root shares of the hashed n-grams in each text, at unit length."""
    chars = Characters(texts, max(ORDERS))
    first = np.repeat(np.arange(len(texts)) << BITS, np.diff(chars.starts, append=len(chars.codes) - max(ORDERS)))
    counts = sum(np.bincount(first + found[chars.starts[0] :], minlength=len(texts) << BITS) for found in chars.buckets(ORDERS, BITS))
    rows = np.sqrt(counts.reshape(len(texts), -1), dtype=np.float32)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_margin(x: np.ndarray, positive: np.ndarray, steps: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Weights, with the intercept last, of a linear support vector machine (squared hinge loss).

    Both classes weigh the same. Nesterov steps on the whole sample.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = np.where(positive, 1, -1).astype(x.dtype)
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(x.dtype)
    w = last = np.zeros(x.shape[1], x.dtype)
    rate = 1 / (4 + penalty)
    for k in range(steps):
        ahead = w + k / (k + 3) * (w - last)
        slack = np.maximum(0, 1 - y * (x @ ahead))
        last, w = w, ahead - rate * (penalty * ahead - 2 * (weight * slack * y) @ x)
    return w


class LanguageModel:
    """One machine per pair of families, and per pair of languages of a family."""

    def __init__(self, x: np.ndarray, langs: list[str]):
        names, of = np.array(langs), np.array([FAMILY.get(lang, lang) for lang in langs])
        self.families = sorted(set(of))
        self.members = {f: sorted(set(names[of == f])) for f in self.families}
        self.pairs: list[Pair] = []
        weights = []
        for labels, groups in ((of, [self.families]), (names, self.members.values())):
            for a, b in (p for group in groups for p in combinations(group, 2)):
                rows = (labels == a) | (labels == b)
                self.pairs.append((a, b))
                weights.append(fit_margin(x[rows], labels[rows] == a))
        self.weights = np.array(weights, np.float32).reshape(len(weights), -1)

    def vote(self, margins: np.ndarray, group: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The winner's place in ``group`` for each text, and how sure its closest win is (0.5 to 1)."""
        votes = np.zeros((len(margins), len(group)))
        least = np.ones((len(margins), len(group)))
        for i, j in combinations(range(len(group)), 2):
            sure = 1 / (1 + np.exp(-3 * margins[:, self.pairs.index((group[i], group[j]))]))
            for k, p in ((i, sure), (j, 1 - sure)):
                votes[:, k] += (p > 0.5) + 0.1 * p
                least[:, k] = np.minimum(least[:, k], p)
        best = votes.argmax(axis=1)
        return best, least[np.arange(len(best)), best]

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        """The language of each text and a score from 0 to 1."""
        x = shares(texts)
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1] if len(self.weights) else np.zeros((len(texts), 0))
        family, sure = self.vote(margins, self.families)
        langs = np.empty(len(texts), object)
        for k, name in enumerate(self.families):
            if len(rows := np.flatnonzero(family == k)):
                best, within = self.vote(margins[rows], self.members[name])
                langs[rows] = np.array(self.members[name], object)[best]
                sure[rows] *= within
        return list(langs), sure.tolist()


def fit_languages(docs: DataFrame, training: Column, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Learn from texts with a ``lang`` for which ``training`` holds, or None if there are none.

    About ``sample_rows`` texts are used at most, equally many of each language, picked by a
    hash of ``doc_id``. Their n-gram shares are computed on the workers.
    """
    labelled = docs.where(training & F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    each = max(1, sample_rows // len(counts))
    pick = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chance = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, each / n)))
    rows = with_text_columns(labelled.where(pick < chance[F.col("lang")]), lambda texts: [[r.astype(np.float16).tobytes() for r in shares(texts)]], "shares binary", ["lang"]).collect()
    return LanguageModel(np.array([np.frombuffer(r.shares, np.float16) for r in rows], np.float32), [r.lang for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel | None, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    Texts that are null or hold no letter are ``und`` with score 0, as is every text without a
    model. Input columns with these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[bytes]) -> tuple[list[str], list[float]]:
        if sent.value is None:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        langs, scores = [], []
        for k in range(0, len(texts), 500):
            part = texts[k : k + 500]
            lang, score = sent.value.predict(part)
            lettered = [any(map(str.isalpha, t.decode("utf-8", "replace"))) for t in part]
            langs += [a if ok else UNDETERMINED for a, ok in zip(lang, lettered, strict=True)]
            scores += [a if ok else 0.0 for a, ok in zip(score, lettered, strict=True)]
        return langs, scores

    return with_text_columns(docs, compute, "lang_pred string, score double", keep)
