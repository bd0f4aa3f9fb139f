"""Near-duplicates by shared shingles, spelling variants and hard negatives against plain versions. All rows are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shopfunnel.llm import minhash, negatives, spelling


def grouped(sets, percent):
    """The smallest id reachable over links between sets that share enough."""
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    letters = [f"w{k}" for k in range(40)]
    texts = [" ".join(rng.choices(letters, k=rng.choice([1, 2, 5, 6, 30, 60]))) for _ in range(25)]
    for base in list(texts):
        words = base.split()
        for _ in range(4):
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(letters).upper()
            texts.append(" ".join(words))
    texts += [texts[4], " \t ", "", None, None, "x " * 40_000, "X\n" * 40_001, "eins", "Eins "]
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("digest", F.lit(1)).withColumn("n_shingles", F.lit("clash"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs, shingle=2).collect()}
    want = grouped(sets, 80)
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_members_outside_the_centre_are_linked_with_each_other(spark):
    # Each text shares 45 of 50 words with the next, but few with those further on.
    def text(k):
        return " ".join(f"w{n}" for n in range(5 * k, 5 * k + 50))

    docs = spark.createDataFrame([(k, text(k)) for k in range(30)], "doc_id long, text string")
    assert {r.component_id for r in minhash.near_duplicates(docs, shingle=1).collect()} == {0}


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "e f g h"), (7, "a b c d"), (7, "i j k l"), (7, "i j k l")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in minhash.near_duplicates(docs, shingle=2).collect()), key=str)
    assert got == [(7, 7), (7, 7), (7, 7), (None, 7), (None, None)]


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_words_one_letter_apart_equal_brute_force(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(150)}
    counts = {w: rng.choice([1, 2, 20, 20, 300, 5000]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").withColumn("size", F.lit("clash"))
    near = {w: {v for v in words if one_apart(v, w)} for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    found = {r.word: (r.form, r.form_n, r.n_near, r.root) for r in spelling.spelling_variants(table).collect()}
    assert found == {w: (form[w], counts.get(form[w]), len(near[w]), root(w)) for w in words}
    # Halves shared by many words are searched in blocks, with the same result.
    cut = {r.word: (r.n_near, r.best.word) for r in spelling.nearest_words(table.select("word", "n"), block=3).collect()}
    assert cut == {w: (len(v), min(v, key=lambda x: (-counts[x], x))) for w, v in near.items() if v}
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_are_counted_whole(spark):
    texts = ["Straßen STRAßEN, straßenx", "kurz", "", None, "Straßen1Straßen_été", "langes-wort " * 30_000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == {"straßen": 4}
    assert {r.word: r.n for r in spelling.count_words(docs, 6, 1).collect()} == {"straßen": 4, "straßenx": 1, "langes": 30_000}


def mined(rows, anchors, positives=5, negatives_=10):
    """The same by sorting all rows for each anchor."""
    out = []
    for a in anchors:
        label, vector = rows[a]
        order = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in rows.items() if i != a)
        for p, i, _ in [r for r in order if r[2] == label][:positives]:
            fits = [r for r in order if r[2] != label and 30 * -p <= 100 * -r[0] <= 90 * -p][:negatives_]
            out += [(a, i, k, j, -p, -s) for k, (s, j, _) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    # Small leaves and blocks, so that the tree has several levels and branches are left out.
    monkeypatch.setattr(negatives, "LEAF_ROWS", 12)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 7)
    monkeypatch.setattr(negatives, "BLOCK_ASKED", 9)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 5)) * 40
    rows = {i: (int(rng.integers(3)), [int(x) for x in centres[i % 6] + rng.normal(size=5) * 4]) for i in range(300)}
    rows |= {i: (i % 2, [9, 9, 9, 9, 9]) for i in range(300, 340)}
    odd = [(400, None, [1] * 5), (401, 1, None), (None, 1, [1] * 5)]
    table = spark.createDataFrame([*((i, a, v) for i, (a, v) in rows.items()), *odd], "id long, label int, vector array<long>").withColumn("leaf", F.lit("clash"))
    want = mined(rows, [i for i in rows if i % 10 == 0])
    for docs in (table, table.union(table)):
        found = negatives.hard_negatives(docs, F.col("id") % 10 == 0, sample_rows=100)
        assert sorted(map(tuple, found.collect())) == want
    assert negatives.hard_negatives(table.limit(0), F.col("id") % 10 == 0).count() == 0


def test_vectors_with_missing_or_endless_components_are_null(spark):
    table = spark.createDataFrame([([0.5, -0.01],), ([None, 1.0],), ([float("nan")],), ([float("-inf")],), ([],), (None,)], "v array<float>")
    assert [r.w for r in table.select(negatives.whole_numbers("v", 256).alias("w")).collect()] == [[128, -3], None, None, None, [], None]


def test_shared_keys_are_found_across_batches():
    keys = [1, 2, 2, 3, 4, 4, 4, 5, 6, 7, 7, 8]
    for cuts in ([12], [2, 3, 5, 12], range(13)):
        edges = [0, *cuts]
        batches = [pa.RecordBatch.from_pydict({"key": pa.array(keys[a:b], pa.int64()), "set": pa.array(range(a, b), pa.int64())}) for a, b in zip(edges, edges[1:])]
        found = [i for b in minhash.shared_keys(iter(batches)) for i in b.column("set").to_pylist()]
        # The first and last row may go on in the tasks beside this one.
        assert found == [0, 1, 2, 4, 5, 6, 9, 10, 11]
    assert sum(b.num_rows for b in minhash.shared_keys(iter([]))) == 0


def test_a_larger_index_has_larger_leaves_not_more():
    sample = np.random.default_rng(1).normal(size=(20_000, 8))
    assert negatives.Tree(sample, 2_000_000).leaves == negatives.Tree(sample, 500_000).leaves
