"""Language model of variable-length contexts: a probabilistic suffix tree.

A context (the last few words) stays in the tree when its next-word
distribution diverges from that of the next shorter context, weighed by how
often the context was seen. The first time a word follows a context only
suggests the link; just further times count as evidence, so chance meetings
leave no trace. A word's probability comes from the longest context in the tree,
smoothed with the shorter ones down to the word's own frequency.

The tree grows with the corpus, so it is a Spark table. It holds one number
for each run of words: what the run adds to the log probability of a text that
contains it. A text's score is the sum over its runs. Tasks hold the frequent
runs; the others are joined by key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.bloom import BlockedBloom
from retailstar.llm.words import Words, distinct, hash_words, mix, slices
from retailstar.session import stage

_END = np.uint64(0x1F0E_5A3D_77C2_9B41)  # the token after each text's last word
_TURN = np.uint64(0xD6E8FEB86659FD93)


def _tokens(texts: pa.Array) -> Words:
    """Words of each text, lower-cased, and one end token."""
    words = hash_words(texts, lower=True)
    bounds = words.bounds + np.arange(len(words.bounds))
    return Words(np.insert(words.hashes, words.bounds[1:], _END), bounds)


def _join(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """Key of a run of words from those of the run without its last word and
    without its first."""
    return mix(context * _TURN + suffix)


def _runs(tokens: Words, longest: int) -> Iterator[np.ndarray]:
    """For 1 to `longest` words: the key of the run that ends with each token,
    0 where the text has fewer words up to it."""
    place = np.arange(len(tokens.hashes)) - np.repeat(tokens.bounds[:-1], np.diff(tokens.bounds))
    run = tokens.hashes
    yield run
    for k in range(1, longest):
        before = np.zeros(len(run), np.uint64)
        before[1:] = run[:-1]
        run = np.where(place >= k, _join(before, run), np.uint64(0))
        yield run


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted key among sorted keys, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    order = np.argsort(wanted)  # searches for neighbours share the processor's cache
    wanted = wanted[order]
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = np.empty(len(wanted), np.int64)
    found[order] = np.where(keys[at] == wanted, at, -1)
    return found


class _Tally:
    """Counts by key over many slices, handed on before they grow large."""

    def __init__(self, most: int = 2_000_000) -> None:
        self.most, self.parts, self.held = most, [], 0

    def add(self, *columns: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Columns: key, count, then values that follow from the key."""
        self.parts.append(columns)
        self.held += len(columns[0])
        if self.held > self.most:
            yield from self.flush(self.most // 2)

    def flush(self, above: int = 0) -> Iterator[list[np.ndarray]]:
        if not self.parts:
            return
        columns = [np.concatenate(x) for x in zip(*self.parts, strict=True)]
        keys, first, at = np.unique(columns[0], return_index=True, return_inverse=True)
        merged = [keys, np.bincount(at, columns[1], len(keys)).astype(np.int64), *(c[first] for c in columns[2:])]
        self.parts, self.held = [], 0
        if len(keys) > above:
            yield merged
        else:
            self.parts, self.held = [tuple(merged)], len(keys)


def _batch(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names)


class Model(NamedTuple):
    """`base` and `gain` of a run are what it adds to the log10 probability of
    a text by word frequencies alone and by the tree, beyond that of an unseen
    word for each token. Runs that aren't in the model add nothing."""

    depth: int
    total: int
    distinct: int
    runs: np.ndarray  # frequent runs, sorted
    base: np.ndarray
    gain: np.ndarray
    others: DataFrame  # `run`, `base`, `gain` of all other runs
    known: BlockedBloom  # of the other runs


def fit(docs: DataFrame, depth: int = 3, least: int = 3, evidence: float = 8.0, frequent_share: float = 4e-7, text_col: str = "text") -> Model:
    """Learn from all whole texts. Every word counts, and each word that
    follows a context of up to `depth` words at least `least` times, whatever
    the corpus size. A context stays if the words after it give at least
    `evidence` (nats) that it tells more than the shorter one; only contexts
    in the tree are made longer. Runs that make up `frequent_share` of all
    tokens are copied into tasks (at most 1 / frequent_share of each length)."""
    texts = docs.select(F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally()
        for batch in slices(batches, "text", 1 << 20):
            found, n = np.unique(_tokens(batch.column(0)).hashes, return_counts=True)
            yield from (_batch(x, ["run", "count"]) for x in tally.add(found, n))
        yield from (_batch(x, ["run", "count"]) for x in tally.flush())

    words = stage(texts.mapInArrow(count, "run long, count long").groupBy("run").agg(F.sum("count").alias("count")), "vocabulary")
    sums = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    own = F.log10(F.col("count") + F.lit(1.0))
    parts = [words.select("run", "count", own.alias("base"), own.alias("gain"))]
    shorter = words.select("run", "count", (own - F.log10(F.lit(sums.total + sums.distinct + 1.0))).alias("odds"))
    for length in range(1, depth + 1):
        steps, contexts = _grow(texts, shorter, length, least, evidence)
        parts += [x.select("run", "count", F.lit(0.0).alias("base"), "gain") for x in (steps, contexts)]
        shorter = steps.select("run", "count", "odds")

    runs = reduce(DataFrame.union, parts).groupBy("run").agg(F.max("count").alias("count"), F.sum("base").alias("base"), F.sum("gain").alias("gain"))
    runs = stage(runs, "runs")
    frequent = F.col("count") >= sums.total * frequent_share
    held = runs.where(frequent).select("run", "base", "gain").toArrow()
    keys, base, gain = (held[name].to_numpy() for name in ("run", "base", "gain"))
    keys = keys.view(np.uint64)
    order = np.argsort(keys)
    others = runs.where(~frequent).select("run", "base", "gain")
    return Model(depth, sums.total, sums.distinct, keys[order], base[order], gain[order], others, BlockedBloom(others, "run"))


def _count_steps(texts: DataFrame, shorter: DataFrame, length: int, least: int) -> DataFrame:
    """Runs of `length` + 1 words that occur at least `least` times: `run`,
    `context` (without the last word), `suffix` (without the first), `count`."""
    frequent = BlockedBloom(shorter.where(F.col("count") >= least), "run")  # a run is never more frequent than its parts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally()
        names = ["count", "context", "suffix"]
        for batch in slices(batches, "text", 1 << 20):
            *_, part, run = _runs(_tokens(batch.column(0)), length + 1)
            often = frequent.has(part)
            at = np.flatnonzero(often[1:] & often[:-1] & (run[1:] != 0)) + 1
            found, first, n = np.unique(run[at], return_index=True, return_counts=True)
            at = at[first]
            yield from (_batch(x[1:], names) for x in tally.add(found, n, part[at - 1], part[at]))
        yield from (_batch(x[1:], names) for x in tally.flush())

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, suffix, n = (batch.column(i).to_numpy() for i in range(3))
            yield _batch([_join(context.view(np.uint64), suffix.view(np.uint64)), context, suffix, n], ["run", "context", "suffix", "count"])

    counted = texts.mapInArrow(count, "count long, context long, suffix long")
    sums = counted.groupBy("context", "suffix").agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    return sums.mapInArrow(name, "run long, context long, suffix long, count long")


def _grow(texts: DataFrame, shorter: DataFrame, length: int, least: int, evidence: float) -> tuple[DataFrame, DataFrame]:
    """Contexts of `length` words that diverge, and the words after them.
    `shorter` has the runs of `length` words with the `odds`
    (log10 probability) of their last word."""
    steps = _count_steps(texts, shorter, length, least)
    steps = steps.join(shorter.select(F.col("run").alias("context"), F.col("count").alias("size")), "context")
    steps = stage(steps.join(shorter.select(F.col("run").alias("suffix"), F.col("odds").alias("lower")), "suffix").drop("suffix"), "steps")
    share = F.col("count") / F.col("size")
    contexts = steps.groupBy("context").agg(
        F.max("size").alias("size"),
        (F.count("*") + 1).alias("kinds"),  # weight of the shorter context
        F.sum("count").alias("seen"),
        F.sum((F.col("count") - 1) * (F.ln(share) - F.col("lower") * float(np.log(10)))).alias("evidence"),
        F.sum(F.pow(F.lit(10.0), "lower")).alias("expected"),
    )
    # All other words are rarer after the context than elsewhere, which counts against it.
    left = F.col("size") - F.col("seen")
    less = F.when(left > 0, left * F.ln(left / F.col("size") / F.greatest(1 - F.col("expected"), F.lit(1e-9)))).otherwise(0.0)
    rest = F.log10((F.col("kinds") + F.col("size") - F.col("seen")) / (F.col("size") + F.col("kinds")))
    contexts = stage(contexts.where(F.col("evidence") + less >= evidence).select("context", "size", "kinds", rest.alias("rest")), "contexts")
    odds = F.log10(F.col("count") / (F.col("size") + F.col("kinds")) + F.pow(F.lit(10.0), F.col("rest") + F.col("lower")))
    grown = steps.join(contexts.drop("size"), "context").withColumn("odds", odds)
    gain = F.col("odds") - F.col("rest") - F.col("lower")
    return stage(grown.select("run", "count", "odds", gain.alias("gain")), "grown"), contexts.select(F.col("context").alias("run"), F.col("size").alias("count"), F.col("rest").alias("gain"))


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: the id column, `n_tokens` (words and one end
    token), `n_known` (tokens the model has seen), `base_score` and `score`
    (log10 probability of the text by word frequencies alone and by the tree).

    One row per input row. Null and empty texts are one end token.
    """
    depth, runs, known = model.depth, model.runs, model.known
    bases, gains = np.append(model.base, 0.0), np.append(model.gain, 0.0)  # the last for runs that aren't frequent
    unseen = -np.log10(model.total + model.distinct + 1)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    kind = rows.schema["id"].dataType.simpleString()
    names = ["row", "run", "times", "id", "copies", "n_tokens", "n_known", "base", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            tokens = _tokens(batch.column(1))
            heads, owners = tokens.bounds[:-1], tokens.owners()
            own, full, rare = np.zeros(len(owners)), np.zeros(len(owners)), []
            for found in _runs(tokens, depth + 1):
                at = _find(runs, found)
                own += bases[at]
                full += gains[at]
                left = np.flatnonzero((at < 0) & (found != 0))
                left = left[known.has(found[left])]
                rare.append((owners[left], found[left]))
            size = batch.num_rows
            zero = np.zeros(size, np.int64)
            place = mix(batch.column(2).to_numpy().view(np.uint64) + np.uint64(1)).view(np.int64)  # of no run
            sums = [np.diff(tokens.bounds), np.add.reduceat((own > 0).astype(np.int64), heads), np.add.reduceat(own + unseen, heads), np.add.reduceat(full + unseen, heads)]
            yield pa.RecordBatch.from_arrays([batch.column(2), pa.array(place), pa.array(zero), batch.column(0), pa.array(zero + 1), *map(pa.array, sums)], names)
            # Other runs wait for the join.
            owner, found, times = distinct(*(np.concatenate(x) for x in zip(*rare, strict=True)))
            owner = pa.array(owner)
            nothing = pa.array(np.zeros(len(times), np.int64))
            blank = pa.array(np.zeros(len(times)))
            yield pa.RecordBatch.from_arrays([batch.column(2).take(owner), pa.array(found.view(np.int64)), pa.array(times), pa.nulls(len(times), batch.column(0).type), nothing, nothing, nothing, blank, blank], names)

    parts = rows.mapInArrow(score, f"row long, run long, times long, id {kind}, copies long, n_tokens long, n_known long, base double, score double")
    others = model.others.select("run", F.col("base").alias("own"), "gain")
    sums = (
        parts.join(others, "run", "left")
        .groupBy("row")
        .agg(
            F.max("id").alias("id"),
            F.sum("copies").alias("copies"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(F.col("own") > 0, F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(F.col("base") + F.coalesce("own", F.lit(0.0)) * F.col("times")).alias("base"),
            F.sum(F.col("score") + F.coalesce("gain", F.lit(0.0)) * F.col("times")).alias("score"),
        )
    )
    each = sums.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))  # repeated rows were summed
    return each.select(
        F.col("id").alias(id_col),
        *((F.col(c) / F.col("copies")).cast("long").alias(c) for c in ("n_tokens", "n_known")),
        (F.col("base") / F.col("copies")).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"),
    )
