"""Master keys that a mistyped key may stand for.

Two texts are one edit apart only if they are equal after deleting at most one
character from each. So each text is filed under itself and under all texts
that lack one of its characters, texts that share such a form are candidates,
and the edit distance decides. No text is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _forms(text: str) -> Column:
    """The text and what is left of it without any one of its characters."""
    places = F.filter(F.sequence(F.lit(0), F.char_length(text)), lambda i: (i == 0) | (i <= F.char_length(text)))
    return F.array_distinct(F.transform(places, lambda i: F.when(i == 0, F.col(text)).otherwise(
        F.concat(F.substring(F.col(text), F.lit(1), i - 1), F.substring(F.col(text), i + 1, F.char_length(text))))))


def one_edit_apart(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of ``unknown_id`` and ``candidate_id`` that differ by one
    character inserted, deleted or replaced. Both inputs have distinct ids."""
    left = unknown.select("unknown_id", F.explode(_forms("unknown_id")).alias("form"))
    right = known.select("candidate_id", F.explode(_forms("candidate_id")).alias("form"))
    met = left.join(right, "form").where(F.levenshtein("unknown_id", "candidate_id", 1) == 1)
    return met.select("unknown_id", "candidate_id").distinct()


def repair_product_ids(lines: DataFrame, products: DataFrame) -> DataFrame:
    """For each product id on sales lines that no master row has: the master
    ids within one edit, how many there are, and how many lines are affected.
    An id without a candidate has one row with a null one."""
    known = products.select(F.col("product_id").alias("candidate_id")).distinct()
    used = lines.where("product_id is not null").groupBy(F.col("product_id").alias("unknown_id")).agg(F.count(F.lit(1)).alias("lines"))
    unknown = used.join(known, F.col("unknown_id") == F.col("candidate_id"), "left_anti")
    pairs = one_edit_apart(unknown, known)
    counts = pairs.groupBy("unknown_id").agg(F.count(F.lit(1)).alias("candidates"))
    return (unknown.join(pairs, "unknown_id", "left").join(counts, "unknown_id", "left")
            .select("unknown_id", "candidate_id", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), "lines"))
