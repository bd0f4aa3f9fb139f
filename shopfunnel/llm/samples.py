"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, each: int) -> tuple[DataFrame, dict]:
    """Texts with their ``label``, at most ``each`` of every label, and how many each label has in all.

    ``labels`` has ``doc_id`` and ``label``; null labels are left out, and of several labels
    for one document the largest counts. Rows are picked by a hash of ``doc_id``. Only the
    picked ids are sent to the workers, so the texts are not shuffled.
    """
    known = labels.where("label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    total = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).orderBy("label").collect()}
    picked = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each) for k in total]
    ids = reduce(DataFrame.unionByName, picked, known.limit(0))
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("label", "text"), total
