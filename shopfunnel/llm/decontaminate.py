"""Find benchmark passages in documents with a Wu-Manber search over words.

Every window of consecutive benchmark words is a pattern. Blocks of words take the place of
character blocks: a table says how far the search may jump after each block, a hash of a
pattern's last block selects the patterns that may end there, and comparing the words
confirms an occurrence.
"""

from __future__ import annotations

import re
from collections import defaultdict
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfunnel.llm.batches import with_text_columns

#: Words of a text whose A-Z are lower-cased: runs of 0-9, a-z and non-ASCII characters.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Benchmark text searched for in one pass; a larger benchmark takes several passes. The tables
#: take about 130 times as much memory in every worker process.
PASS_BYTES = 2 << 20

FOUND = "n_words long, hit_spans array<struct<start:long,end:long>>, benchmark_items array<string>"


def words(text: bytes) -> list[bytes]:
    return WORD.findall(text.lower())


class WindowSearch:
    """Wu-Manber search for patterns of one length, counted in words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(3, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                key = pattern[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.far), length - end)
            self.buckets[pattern[-self.block :]][pattern] = items

    def spans(self, text: list[bytes], items: set[str]) -> list[tuple[int, int]]:
        """Occurrences as (first word, end), adding the items they belong to."""
        found, end, block, jump, far = [], self.length, self.block, self.shift.get, self.far
        while end <= len(text):
            key = tuple(text[end - block : end])
            step = jump(key, far)
            if not step:
                owners = self.buckets[key].get(tuple(text[end - self.length : end]))
                if owners is not None:
                    found.append((end - self.length, end))
                    items |= owners
                step = 1
            end += step
        return found


def build_searches(items: list[tuple[str | None, bytes]], window: int) -> list[WindowSearch]:
    """One search per pattern length: full windows, and whole items of fewer words."""
    patterns: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
    for item_id, text in items:
        w = words(text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            patterns[size].setdefault(tuple(w[i : i + size]), set()).update([item_id] if item_id is not None else [])
    return [WindowSearch(size, found) for size, found in patterns.items()]


def merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Spans joined where they touch or overlap."""
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, keep: list[str] | None = None, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """``docs`` with the benchmark passages that each text holds.

    Adds ``n_words``, ``hit_spans`` (word ranges covered by any window of ``window`` words,
    joined where they meet) and ``benchmark_items`` (ids of the items found, as text, sorted).
    A benchmark item with fewer words is one window; one without words matches nothing; a null
    text has no words; an item without an id marks words but is not listed. Input columns with
    these names are replaced.

    Patterns are sent to the workers in passes of at most about ``pass_bytes`` of benchmark
    text. With more than one pass, results are joined by a digest of the document's text, so ids
    may repeat or be null.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("binary").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, ceil(size / pass_bytes))
    if passes > 1:
        keep = [*(docs.columns if keep is None else keep), "__digest"]
        docs = docs.withColumn("__digest", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))

    def one_pass(k: int, kept: list[str] | None) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        searches = spark.sparkContext.broadcast(build_searches([(r.id, bytes(r.text)) for r in part], window))

        def compute(texts: list[bytes]) -> tuple[list, list, list]:
            counts, spans, owners = [], [], []
            for text in texts:
                w, found = words(text), set()
                hits = [s for search in searches.value for s in search.spans(w, found)]
                counts.append(len(w))
                spans.append(merged(hits))
                owners.append(sorted(found))
            return counts, spans, owners

        return with_text_columns(docs, compute, FOUND, kept)

    out = one_pass(0, keep)
    for k in range(1, passes):
        hits = one_pass(k, ["__digest"]).where("size(hit_spans) > 0").dropDuplicates(["__digest"])
        more = hits.select("__digest", F.col("hit_spans").alias("more_spans"), F.col("benchmark_items").alias("more_items"))
        out = (
            out.join(more, "__digest", "left")
            .withColumn("hit_spans", joined_spans(F.concat("hit_spans", F.coalesce("more_spans", F.array().cast("array<struct<start:long,end:long>>")))))
            .withColumn("benchmark_items", F.array_sort(F.array_union("benchmark_items", F.coalesce("more_items", F.array().cast("array<string>")))))
            .drop("more_spans", "more_items")
        )
    return out.drop("__digest")


def joined_spans(spans):
    """The array of spans, joined where they touch or overlap."""

    def add(done, span):
        last = F.element_at(done, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        meets = (F.size(done) > 0) & (span["start"] <= F.try_element_at(done, F.lit(-1))["end"])
        return F.when(meets, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(grown))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start:long,end:long>>"), add)


def hit_words():
    """Number of a document's words that lie in benchmark passages."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(n_hit, n_words, share: int = 20):
    """At least one word in ``share`` lies in benchmark passages."""
    return (n_hit > 0) & (n_hit * share >= n_words)
