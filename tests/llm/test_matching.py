"""Benchmark passages, secrets, licenses and address rules. All texts and credentials are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shopfunnel.llm import decontaminate, licenses, secret_spans, urls


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def brute_hits(text, items, window):
    w, hit, found = decontaminate.words(text.encode()), set(), set()
    for k, item in items.items():
        p = decontaminate.words(item.encode())
        n = min(window, len(p))
        for a in range(len(p) - n + 1 if n else 0):
            for b in range(len(w) - n + 1):
                if w[b : b + n] == p[a : a + n]:
                    hit |= set(range(b, b + n))
                    found.add(str(k))
    return len(w), len(hit), sorted(found)


def test_benchmark_search_equals_brute_force(spark):
    rng = random.Random(3)

    def text(n):
        return " ".join(rng.choice(["a", "b", "C", "É9", "d,"]) for _ in range(n))

    items = {k: text(n) for k, n in enumerate((0, 1, 3, 5, 5, 9, 12))}
    texts = [text(n) for n in (0, 1, 2, 4, 30, 60, 300)] + ["A b C"] * 2
    bench = spark.createDataFrame([*items.items(), (99, None)], "item_id long, text string")
    table = docs(spark, [*texts, None]).withColumn("n_words", F.lit("clash"))
    for pass_bytes in (1 << 20, 20):
        found = decontaminate.find_benchmark_passages(table, bench, window=4, pass_bytes=pass_bytes)
        got = {r.doc_id: (r.n_words, r.hit, r.benchmark_items) for r in found.withColumn("hit", decontaminate.hit_words()).collect()}
        assert got == {k: brute_hits(t or "", items, 4) for k, t in enumerate([*texts, None])}
    twice = table.union(table).withColumn("doc_id", F.lit(None).cast("long"))
    found = decontaminate.find_benchmark_passages(twice, bench, window=4, pass_bytes=20)
    assert found.columns == ["doc_id", "text", "n_words", "hit_spans", "benchmark_items"] and found.count() == 2 * table.count()
    assert decontaminate.find_benchmark_passages(table, bench.limit(0)).where("size(hit_spans) > 0").count() == 0
    assert decontaminate.find_benchmark_passages(table.limit(0), bench).count() == 0


def test_secrets(spark):
    key = "x9Kq2LmZ8vTr4WbN7cJd5"
    texts = [f"Été password = hunter22, {key}", "token: abc secret=abcdef", "AKIA" + "B2" * 9, "a" * 32, "3f2504e0-4f89-41d3-9a0c-0305e82c3301", "", None]
    found = secret_spans.find_secrets(docs(spark, texts), redact="#").orderBy("doc_id").collect()
    kinds = [[s.kind for s in r.secrets] for r in found]
    assert kinds[0] == ["assign", "random"] and kinds[1] == ["assign"] and "access" in kinds[2]
    assert kinds[3:] == [["hex"], [], [], []]
    assert found[0].text == "Été #, #"


def test_keys_of_letters_alone_are_secrets(spark):
    keys = ["QmZkTrWbNcJdLpXvHsFgYqRtUw", "qmzktrwbncjdlpxvhsfgyqrtuw", "QMZKT-RWBNC-JDLPX-VHSFG"]
    names = ["is_ok_to_go_on_if_no_id", "src/main/java/com/foo/BarBaz", "getUserNameFromDatabase", "/usr/share/doc/a/b/c/d", "internationalisation", "-" * 30]
    found = secret_spans.find_secrets(docs(spark, [*keys, *names]), redact="#").orderBy("doc_id").collect()
    assert [r.text for r in found] == ["#"] * len(keys) + names


def test_licenses_and_phrases(spark):
    texts = ["Under the Apache License,\n * Version 2.0. CC-BY; all rights reserved", "GNU General Public License v3", "cc byx", "?!", "", None]
    table = docs(spark, texts).withColumn("licenses", F.lit("clash"))
    got = licenses.phrase_places(licenses.scan_licenses(table)).orderBy("doc_id").collect()
    assert [d.label for d in got[0].licenses] == ["apache-2.0"] and [d.label for d in got[1].licenses] == ["gpl-3.0"]
    assert [(r.n_words, r.n_base, r.first_word, r.last_word) for r in got] == [(12, 2, 7, 9), (5, 1, 1, 1), (2, 0, None, None), *[(0, 0, None, None)] * 3]
    assert sorted(got[0].base) == ["cc-by", "reserved"]


def test_short_names_and_addresses_of_licenses(spark):
    cases = {
        "Licensed under GPLv3.": "gpl-3.0",
        "released under LGPL 2.1": "lgpl-2.1",
        "Licensed under Apache 2.0": "apache-2.0",
        "see https://creativecommons.org/licenses/by/4.0/": "cc-by-4.0",
        "https://creativecommons.org/licenses/by-nc-sa/3.0": "cc-by-nc-sa-3.0",
        "https://www.gnu.org/licenses/gpl-3.0.html": "gpl-3.0",
        "http://mozilla.org/MPL/2.0/": "mpl-2.0",
    }
    got = licenses.scan_licenses(docs(spark, [*cases])).orderBy("doc_id").collect()
    assert [[d.label for d in r.licenses] for r in got] == [[label] for label in cases.values()]


def test_license_rules_can_pass_the_first_test():
    for rule in licenses.license_rules():
        plain = rule["pattern"].replace("[cs]", "s").lower()
        assert any(sign in plain for sign in licenses.SIGNS), rule


def test_address_rules(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("net/es/", "block")]
    cases = {
        "http://A.Example.COM/en/1?x=/": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://myexample.com/en/1": ("myexample.com", "/en/1", "com/", "allow"),
        "http://x.net/es": ("x.net", "/es", None, "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "x.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in cases], "url string, host string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()} == cases
    assert urls.judge_urls(pages, []).where("rule is not null").count() == 0
