"""Benchmark passages in training documents, by winnowed word fingerprints.

Built from DataFrame expressions alone. Of every run of `window` words, the
smallest hash of its shorter word runs is a fingerprint; so any passage of
that length that a document shares with an item leaves an equal fingerprint on
both sides. Documents with such a hit are extended: all their full windows are
compared with the items' windows.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.session import stage

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once for each row."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    """Hashes of a text's words; A-Z count as a-z."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.array_remove(F.split(lower, _SEPARATORS), ""), lambda w: F.xxhash64(w))


def _each(values: Column, size: int, make: Callable[[Column], Column]) -> Column:
    """make(i) for the start i, from 0, of each run of `size` values."""
    starts = F.when(F.size(values) >= size, F.sequence(F.lit(0), F.size(values) - size))
    return F.coalesce(F.transform(starts, make), F.array().cast("array<bigint>"))


def _runs(words: Column, size: int, salt: int) -> Column:
    """Hash of each run of `size` words."""
    return _each(words, size, lambda i: F.xxhash64(F.lit(salt), *(F.get(words, i + k) for k in range(size))))


def _fingerprints(words: Column, window: int, full: int) -> Column:
    """Fingerprints that hold at least one of any `window` words in a row."""
    size = (full + 1) // 2 if window == full else window
    span = window - size + 1
    if span == 1:
        return _runs(words, size, window)
    return _let(_runs(words, size, window), lambda g: _each(g, span, lambda i: F.least(*(F.get(g, i + k) for k in range(span)))))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Find benchmark passages: one row for each document row with the id,
    `n_words`, `n_hit` (words within a shared passage) and `items` (sorted ids
    of the items concerned, as strings).

    A passage is `window` words in a row of an item, or a whole shorter item.
    Null texts have no words; items without words are never found. Items that
    repeat an id count once; items without an id count for `n_hit` but aren't
    among `items`. Rows that repeat an id and text get equal results.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), _words(F.col(item_text_col)).alias("w"))
    items = items.where("size(w) > 0").withColumn("len", F.least(F.size("w"), F.lit(window)))
    items = stage(items, "items")
    lengths = sorted(row.len for row in items.select("len").distinct().collect())  # `window` values at most

    def per_length(make: Callable[[int], Column]) -> Column:
        """For items: what fits the item's own length."""
        return F.coalesce(*(F.when(F.col("len") == n, make(n)) for n in lengths), F.array().cast("array<bigint>"))

    def all_lengths(words: Column, make: Callable[[Column, int], Column]) -> Column:
        return _let(words, lambda w: F.concat(F.array().cast("array<bigint>"), *(make(w, n) for n in lengths)))

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    marks = _let(_words(F.col("text")), lambda w: F.struct(F.size(w).cast("long").alias("n"), F.array_distinct(all_lengths(w, lambda v, n: _fingerprints(v, n, window))).alias("marks")))
    marked = stage(rows.select("id", "row", marks.alias("m")).select("id", "row", "m.n", "m.marks"), "fingerprints")

    known = items.select(F.explode(per_length(lambda n: _fingerprints(F.col("w"), n, window))).alias("mark")).distinct()
    suspects = marked.select("row", F.explode("marks").alias("mark")).join(known, "mark", "left_semi").select("row").distinct()

    def places(words: Column, n: int) -> Column:
        """Windows of n words, with where they start."""
        return _let(_runs(words, n, n), lambda g: F.transform(g, lambda h, i: F.struct(h.alias("window"), i.alias("start"), F.lit(n).alias("len"))))

    windows = items.select("item", F.explode(per_length(lambda n: _runs(F.col("w"), n, n))).alias("window")).distinct()
    none = F.array().cast("array<struct<window:bigint,start:int,len:int>>")
    shown = rows.join(suspects, "row", "left_semi").dropDuplicates(["row"])
    shown = shown.select("row", F.explode(_let(_words(F.col("text")), lambda w: F.concat(none, *(places(w, n) for n in lengths)))).alias("p")).select("row", "p.*")
    found = shown.join(windows, "window").groupBy("row").agg(
        F.collect_set(F.struct("start", "len")).alias("spans"),
        F.array_sort(F.collect_set("item")).alias("items"),
    )
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["len"] - 1))))
    found = found.select("row", F.size(covered).cast("long").alias("n_hit"), "items")
    return marked.select("id", "row", "n").join(found, "row", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
