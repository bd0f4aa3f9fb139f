"""One entry point ``(spark, data_dir)`` per corpus operator, over the whole tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfunnel.llm import compression, decontaminate, languages, licenses, minhash, mixing, neardup, secret_spans, toxicity, urls

#: Rules for page addresses: host and start of the path, and the verdict.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]
#: Shares of tokens wanted from well-formed and from poorly formed documents.
MIX = {"prose": 0.95, "rough": 0.05}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def bucket_of(buckets: int) -> Column:
    """The held-out bucket of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = decontaminate.find_benchmark_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        decontaminate.hit_words().alias("n_hit"),
        F.size("benchmark_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark_items", ",").cast("binary"), 256).alias("items_sha256"),
        decontaminate.is_contaminated(decontaminate.hit_words(), F.col("n_words")).alias("contaminated"),
    )


def secrets_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document, counted and listed by place."""
    found = secret_spans.find_secrets(read(spark, data_dir, "documents"), keep=["doc_id"])
    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_spans.FORMS))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, secret_spans.FORMS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = read(spark, data_dir, "documents")
    held_out = bucket_of(4) == 2
    model = languages.fit_languages(docs, ~held_out)
    return languages.identify_languages(docs, model, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in each document: places of three phrases, and the labels of all rules."""
    docs = read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = licenses.phrase_places(licenses.scan_licenses(docs))
    best = F.coalesce(F.array_max(F.transform("licenses", lambda d: d["score"])), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.transform("licenses", lambda d: d["label"]))), ",").alias("labels"),
        F.greatest(best, F.when(F.col("n_base") > 0, F.lit(0.5)).otherwise(0.0)).alias("score"),
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is to models learned from six sevenths of them."""
    held_out = bucket_of(7) == 2
    scored = compression.score_texts(read(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    found = neardup.near_duplicates(read(spark, data_dir, "documents"), shingle=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents that share most of their word pairs, and whether a document stands for its group."""
    found = minhash.near_duplicates(read(spark, data_dir, "documents"), shingle=2, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learned from four fifths of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    held_out = bucket_of(5) == 0
    model = toxicity.fit_toxicity(docs, read(spark, data_dir, "labels"), ~held_out)
    scored = toxicity.score_toxicity(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed."""
    return urls.judge_urls(read(spark, data_dir, "pages"), URL_RULES, keep=["page_id"])


def quality_labels(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: ``prose`` for good quality, else ``rough``."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, "prose").when(F.col("quality") == 0, "rough").alias("label"))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that well-formed text reaches its share of tokens."""
    docs = read(spark, data_dir, "documents")
    model = mixing.fit_domains(docs, quality_labels(read(spark, data_dir, "labels")), list(MIX))
    rates = mixing.mixing_rates(docs, model, MIX, ["doc_id", "source"])
    return rates.select("doc_id", "source", "n_tokens", *(F.col("posteriors")[k].alias(f"p_{d}") for k, d in enumerate(MIX)), "rate")
