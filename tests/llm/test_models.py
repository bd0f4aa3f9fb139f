"""Fingerprints, near-duplicates, language, toxicity, probability and mixing. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from shopfunnel.llm import compression, fingerprints, languages, mixing, neardup, toxicity
from shopfunnel.operators.links import components

WORDS = {"en": "the of and thing with house", "de": "der und schaft nicht haus", "fr": "le des une maison avec"}


def prose(rng, lang, n=40):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


def brute_groups(prints, radius):
    found = neardup.Groups(len(prints))
    for i in range(len(prints)):
        near = np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= radius)
        found.join(np.full(len(near), i), near)
    return found.root


def test_trie_join_equals_brute_force():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 60, 1500):
        prints = rng.integers(0, 2**64, max(1, n // 10), dtype=np.uint64)[rng.integers(0, max(1, n // 10), n)]
        for _ in range(5):
            prints = np.where(rng.random(n) < 0.6, prints ^ (np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64)), prints)
        prints = np.unique(prints)
        assert (neardup.trie_join(prints, np.zeros(len(prints), int), 4) == brute_groups(prints, 4)).all()


def test_masks_meet_for_every_close_pair():
    rng = random.Random(2)
    for count in (10, 10**6, 10**9):
        for _ in range(200):
            differ = sum(1 << k for k in rng.sample(range(64), 4))
            assert any(not differ & m for m in neardup.masks(count, 4))


def test_near_duplicates_of_odd_rows(spark):
    texts = {5: "a b c d e f", 3: "A  b\tc d e f", 9: None, 7: "", 8: " ", 4: "other words in this one here"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    assert {r.doc_id: r.component_id for r in neardup.near_duplicates(docs).collect()} == {5: 3, 3: 3, 9: 7, 7: 7, 8: 7, 4: 4}
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in components(links).collect()} == {(k, 0) for k in range(1, 60)}


def test_close_fingerprints(spark):
    rng = random.Random(4)
    base = [rng.getrandbits(128) for _ in range(8)]
    prints = {b ^ sum(1 << k for k in rng.sample(range(128), n)) for b in base for n in (0, 1, 2, 3, 4)}
    halves = {p: tuple(x - (1 << 64) * (x >> 63) for x in (p & (1 << 64) - 1, p >> 64)) for p in prints}
    table = spark.createDataFrame(list(halves.values()), "fp0 long, fp1 long")
    got = sorted((r.fp0, r.fp1, r.near0, r.near1, r.bits) for r in fingerprints.within_radius(table, table).collect())
    assert got == sorted((*halves[a], *halves[b], (a ^ b).bit_count()) for a in prints for b in prints if 0 < (a ^ b).bit_count() <= 3)


def test_every_fingerprint_within_a_wide_radius_is_found(spark):
    rng = random.Random(9)
    prints = {b ^ sum(1 << k for k in rng.sample(range(128), n)) for b in (rng.getrandbits(128) for _ in range(6)) for n in (0, *range(1, 14))}
    halves = {p: tuple(x - (1 << 64) * (x >> 63) for x in (p & (1 << 64) - 1, p >> 64)) for p in prints}
    table = spark.createDataFrame(list(halves.values()), "fp0 long, fp1 long")
    for radius in (0, 1, 10):
        got = sorted((r.fp0, r.fp1, r.near0, r.near1, r.bits) for r in fingerprints.within_radius(table, table, radius).collect())
        assert got == sorted((*halves[a], *halves[b], (a ^ b).bit_count()) for a in prints for b in prints if 0 < (a ^ b).bit_count() <= radius)


def test_fingerprints_of_equal_and_empty_texts(spark):
    docs = spark.createDataFrame([(0, "One two, three"), (1, "one TWO three"), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: (r.fp0, r.fp1) for r in fingerprints.add_fingerprints(docs, ["doc_id"]).collect()}
    assert got[0] == got[1] != got[2] == got[3] == (0, 0)


def test_language_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(k, (prose(rng, lang) + (" you idiots" if k % 3 == 0 else "")), lang, int(k % 3 == 0)) for k in range(240) for lang in [rng.choice([*WORDS])]]
    docs = spark.createDataFrame([*rows, (998, None, "en", None), (999, "12 !", None, 1)], "doc_id long, text string, lang string, toxic int").withColumn("score", F.lit("clash"))
    train = F.col("doc_id") < 160
    found = languages.identify_languages(docs, languages.fit_languages(docs, train)).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found if r.doc_id < 900)
    assert {r.lang_pred for r in found if r.doc_id > 900} == {"und"}
    assert languages.fit_languages(docs.limit(0), train) is None
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"), train)).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored if r.doc_id < 900)
    toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic").limit(0))).collect()


def test_probabilities_of_bytes_sum_to_one(spark):
    rng = random.Random(6)
    rows = [(k, prose(rng, "en", 20)) for k in range(40)] + [(98, None), (99, "\x00 ünseen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    grams, counts = compression.count_grams([t.encode() for _, t in rows[:40]])
    table = spark.createDataFrame(list(zip(grams.tolist(), counts.tolist(), strict=True)), "gram long, n long")
    model = compression.fit_contexts(table)
    size = np.ones(model.cost.shape[1])
    size[0] = 256 - (len(size) - 1)
    total = (10.0 ** model.cost * size).sum(axis=1)
    assert (total <= 1.0001).all() and total.max() > 0.99
    scored = {r.doc_id: r for r in compression.score_texts(docs, F.col("doc_id") < 40).collect()}
    counts = {}
    for _, t in rows[:40]:
        for w in [*t.split(), None]:
            counts[w] = counts.get(w, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for k, t in rows:
        words = [*(t or "").split(), None]
        assert (scored[k].n_tokens, scored[k].n_known, scored[k].train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert np.isclose(scored[k].base_score, sum(np.log10((counts.get(w, 0) + 1) / (n + v + 1)) for w in words))
        assert scored[k].score < 0


def brute_probability(text, training):
    """log10 of the text's probability, with every context seen in training."""
    follow = {}
    for t in training:
        data = bytes(5) + t + b"\0"
        for i in range(5, len(data)):
            for k in range(6):
                after = follow.setdefault(data[i - k : i], {})
                after[data[i]] = after.get(data[i], 0) + 1
    data, score = bytes(5) + text + b"\0", 0.0
    for i in range(5, len(data)):
        left, out = 1.0, set()
        for k in range(5, -1, -1):
            own = {b: n for b, n in follow.get(data[i - k : i], {}).items() if b not in out}
            total = sum(own.values()) + len(own)
            if data[i] in own:
                left *= own[data[i]] / total
                break
            left *= len(own) / total if own else 1
            out |= set(own)
        else:
            left /= 256 - len(out)
        score += np.log10(left)
    return score


def test_rare_contexts_count(spark, monkeypatch):
    rng = random.Random(8)
    texts = [prose(rng, rng.choice([*WORDS]), 12) for _ in range(30)] + ["", "ünseen \x00 words", "the the house, thing"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for share, n_train in ((1_000_000, 25), (40, 25), (40, 0)):
        monkeypatch.setattr(compression, "CONTEXT_SHARE", share)
        got = {r.doc_id: r.score for r in compression.score_texts(docs, F.col("doc_id") < n_train).collect()}
        want = [brute_probability(t.encode(), [t.encode() for t in texts[:n_train]]) for t in texts]
        assert np.allclose([got[k] for k in range(len(texts))], want, rtol=1e-5)


def test_rates_reach_the_targets(spark):
    rng = random.Random(7)
    rows = [(k, prose(rng, "en") if k % 4 else "| %% 12 " * 10, "a" if k % 4 else "b") for k in range(200)] + [(999, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string").withColumn("rate", F.lit("clash"))
    model = mixing.fit_domains(docs, docs.select("doc_id", "label"), ["a", "b"])
    got = mixing.mixing_rates(docs, model, {"a": 0.3, "b": 0.7})
    sums = got.agg(*(F.sum(F.col("n_tokens") * F.col("rate") * F.col("posteriors")[k]) for k in (0, 1)), F.sum("n_tokens"), F.min("rate")).first()
    assert np.isclose(sums[0] / sums[2], 0.3, atol=1e-3) and np.isclose(sums[1] / sums[2], 0.7, atol=1e-3) and sums[3] >= 0
    assert mixing.mixing_rates(docs.limit(0), model, {"a": 1.0}).count() == 0
