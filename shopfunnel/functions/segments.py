"""Focus segments: ordered rules that name a segment from an item field.

A rule ``(rule_key, label, field, match_value, position)`` matches a line when the line's
``field`` equals ``match_value`` after both are stripped of Unicode white space and
upper-cased. The first matching rule by position names the segment; no match gives null.

Lines are joined with the rules once per field that the rules test. Spark sends a small rule
table to every task and shuffles for a large one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import canonical, strip


@dataclass(frozen=True)
class Rules:
    """The cleaned rule table, and the item fields that its rules test."""

    table: DataFrame
    fields: tuple[str, ...]


def load_rules(rules: DataFrame) -> Rules:
    """Cleans the rule table. Only the names of the tested fields are read here."""
    table = rules.select(
        strip("rule_key").alias("rule_key"),
        F.col("label"),
        strip("field").alias("field"),
        canonical("match_value").alias("match_value"),
        F.col("position").cast("int").alias("position"),
    ).where("field is not null and match_value is not null")
    return Rules(table, tuple(sorted(r.field for r in table.select("field").distinct().collect())))


def with_segment(lines: DataFrame, rules: Rules) -> DataFrame:
    """``lines`` with ``segment`` and ``segment_label``, the key and label of the first matching rule, or null.

    ``lines`` must have every field that the rules test.
    """
    out, found = lines, []
    for field in rules.fields:
        first = F.min(F.struct("position", "rule_key", "label"))
        values = rules.table.where(F.col("field") == field).groupBy(F.col("match_value").alias(f"_{field}_value")).agg(first.alias(f"_{field}_rule"))
        out = out.join(values, canonical(field) == F.col(f"_{field}_value"), "left")
        found.append(F.col(f"_{field}_rule"))
    none = F.lit(None).cast("struct<position:int,rule_key:string,label:string>")
    best = F.least(none, none, *found)
    return out.select(*lines.columns, best["rule_key"].alias("segment"), best["label"].alias("segment_label"))
