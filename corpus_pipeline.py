"""Prepare a text corpus for training in five stages, each on what the one before kept.

Every stage takes (spark, documents, folder of the other tables) and returns a DataFrame that
is written as a table before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfunnel.llm import decontaminate, mixing, neardup, queries, secret_spans, toxicity
from shopfunnel.session import written

#: Takes the place of each secret.
REDACTED = "[secret]"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier, learned from all labelled ones, does not reject as toxic."""
    model = toxicity.fit_toxicity(docs, queries.read(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs.withColumnRenamed("score", "__score"), model).where("score < 0.5").drop("score").withColumnRenamed("__score", "score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near-duplicates; rows without an id stay."""
    groups = neardup.near_duplicates(docs, shingle=4, radius=4)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark."""
    found = decontaminate.find_benchmark_passages(docs, queries.read(spark, data_dir, "benchmark"))
    return found.where(~decontaminate.is_contaminated(decontaminate.hit_words(), F.col("n_words"))).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` counted anew."""
    return secret_spans.find_secrets(docs, redact=REDACTED).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def weigh_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the ``rate`` at which to use each; those with rate 0 are left out."""
    model = mixing.fit_domains(docs, queries.quality_labels(queries.read(spark, data_dir, "labels")), list(queries.MIX))
    return mixing.mixing_rates(docs, model, queries.MIX).where("rate > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mixing", weigh_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over ``documents``."""
    docs = queries.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
