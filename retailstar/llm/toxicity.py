"""Toxic passages and document scores from word log-odds.

A word's weight is its log-odds between toxic and clean labelled documents
under a Dirichlet prior that follows the words' overall frequency. A linear
scan finds all maximal-scoring passages of a text. Long texts reach high sums
by chance; extreme-value statistics of the clean documents turn sums into
evidence, and a logistic curve over the labelled documents into a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.words import SYMBOLS, distinct, hash_words, slices
from retailstar.session import stage

#: A word counts as itself and by its first bytes, so that new forms of known words are weighted too.
STEMS = (0, 6, 5, 4)
#: Weight of words that tell nothing: a passage must earn its length.
IDLE = -0.25
#: Surprise from which a passage counts as toxic by itself: one in a hundred clean texts.
RARE = -math.log(0.01)


class Passage(NamedTuple):
    start: int
    end: int
    score: float


class Model(NamedTuple):
    """What fit() learns; a few megabytes at most."""

    keys: np.ndarray
    weights: np.ndarray
    decay: float
    rate: float
    slope: float
    offset: float

    def weigh(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Weights of all words, and where each text's words begin and end."""
        out = bounds = None
        for stem in STEMS:  # the most telling form of a word decides
            words = hash_words(texts, SYMBOLS, lower=True, stem=stem)
            keys = words.hashes ^ np.uint64(stem)
            if out is None:
                out, bounds = np.full(len(keys), IDLE), words.bounds
            if len(self.keys):
                at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                told = np.where(self.keys[at] == keys, self.weights[at], 0.0)
                out = np.where(np.abs(told) > np.abs(out), told, out)
        return out, bounds

    def surprise(self, score: float, words: int) -> float:
        """Negative log of the chance that a clean text of so many words holds
        a passage of that score. Chance passages above a score are as many as
        the words times `rate`, and fall off exponentially with the score."""
        expected = self.rate * (words + 1) * math.exp(-self.decay * score)
        return -math.log(max(1e-300, -math.expm1(-expected)))

    def evidence(self, scores: list[float], words: int) -> float:
        """Surprise at the highest passage and at all others that are rare too."""
        first, *others = sorted((self.surprise(s, words) for s in scores), reverse=True) or [0.0]
        return first + sum(x for x in others if x > RARE)

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-60.0, min(60.0, self.slope * evidence + self.offset))))


def top_passages(weights: np.ndarray) -> list[Passage]:
    """All maximal-scoring runs of a sequence of weights, in one pass: no run
    can be extended or shortened to score more, and none overlap."""
    sums = np.concatenate([[0.0], np.cumsum(weights)])
    kept: list[tuple[float, float, int, int]] = []  # sum before, sum after, first, end
    for i in np.flatnonzero(weights > 0).tolist():
        low, high, first = float(sums[i]), float(sums[i + 1]), i
        while True:
            j = len(kept) - 1
            while j >= 0 and kept[j][0] >= low:
                j -= 1
            if j < 0 or kept[j][1] >= high:
                kept.append((low, high, first, i + 1))
                break
            low, first = kept[j][0], kept[j][2]
            del kept[j:]
    return [Passage(first, end, high - low) for low, high, first, end in kept]


def fit(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", strength: float = 20.0) -> Model:
    """Learn from the labelled documents, at most `most_labelled` of them,
    drawn by a hash of their ids; that bounds the number of word weights, which
    are all kept. The prior weighs as much as `strength`
    documents of each kind. Null labels and ids are left out. Without
    both kinds of label every text scores the share of toxic labels."""
    drawn = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    drawn = drawn.orderBy(F.xxhash64("id"), "id", "label").limit(most_labelled)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = stage(texts.join(F.broadcast(drawn), "id").select("text", "label"), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            toxic = batch.column(1).to_numpy() == 1
            for stem in STEMS:
                words = hash_words(batch.column(0), SYMBOLS, lower=True, stem=stem)
                # Once for each document: a text that repeats a word tells no more.
                owners, keys, _ = distinct(words.owners(), words.hashes ^ np.uint64(stem))
                found, at = np.unique(keys, return_inverse=True)
                bad = np.bincount(at, toxic[owners], len(found))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(bad.astype(np.int64)), pa.array(np.bincount(at, minlength=len(found)))], ["key", "bad", "n"])

    counts = sample.mapInArrow(count, "key long, bad long, n long").groupBy("key").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    totals = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        share = (bad + 0.5) / (bad + good + 1)
        return Model(np.zeros(0, np.uint64), np.zeros(0), 1.0, 1.0, 0.0, math.log(share / (1 - share)))
    prior = F.col("n") * strength / (bad + good)
    a, b = F.col("bad") + prior, F.col("n") - F.col("bad") + prior
    odds = F.log(a / (bad + strength - a + 1)) - F.log(b / (good + strength - b + 1))
    # Two standard errors less: a few copies of one text prove little. One less
    # again, so that many slightly suspect words don't add up to a passage.
    sure = F.signum("odds") * F.greatest(F.lit(0.0), F.abs("odds") - 2 * F.sqrt(1 / a + 1 / b) - 1)
    terms = counts.withColumn("odds", odds).select("key", sure.alias("weight")).where("weight <> 0").toPandas()
    keys = terms["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    model = Model(keys[order], np.clip(terms["weight"].to_numpy(float)[order], -2, 8), 1.0, 1.0, 1.0, 0.0)
    return _calibrate(model, sample)


def _calibrate(model: Model, sample: DataFrame) -> Model:
    """Fit the decay of chance scores on clean texts and the logistic curve."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            weights, bounds = model.weigh(batch.column(0))
            best = [[p.score for p in top_passages(weights[a:b])] for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(np.diff(bounds)), pa.array(best, pa.list_(pa.float64()))], ["label", "words", "scores"])

    seen = sample.mapInArrow(scan, "label int, words long, scores array<double>").toPandas()
    label, words = seen["label"].to_numpy(float), seen["words"].to_numpy(float)
    top = np.array([max(x, default=0.0) for x in seen["scores"]])
    clean = (label == 0) & (words > 0)
    if clean.any():
        # Scale of the extreme-value distribution from its median and top hundredth.
        middle, high = np.quantile(top[clean], [0.5, 0.99])
        decay = float(np.clip(4.23 / max(high - middle, 1e-3), 0.5, 3.0))
        model = model._replace(decay=decay, rate=0.01 * math.exp(decay * high) / float(words[clean].mean() + 1))
    x = np.array([model.evidence(list(scores), int(n)) for scores, n in zip(seen["scores"], words, strict=True)])
    scale = x.std() or 1.0
    u, w = np.stack([x / scale, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):  # Newton's method with a slight pull to zero
        p = 1 / (1 + np.exp(-np.clip(u @ w, -60, 60)))
        w += np.linalg.solve((u * (p * (1 - p))[:, None]).T @ u + 1e-2 * np.eye(2), u.T @ (label - p) - 1e-2 * w)
    return model._replace(slope=max(0.0, float(w[0] / scale)), offset=float(w[1]))


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: the id column, `score` (0 to 1) and `passages`,
    the toxic word ranges with their weight.

    One row per input row. Null and empty texts hold no passage and get the
    lowest score. Only the id and text columns are read.
    """
    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("weight", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, 1 << 20):
            weights, bounds = model.weigh(batch.column(1))
            scores, found = [], []
            for a, b in zip(bounds, bounds[1:], strict=False):
                passages = top_passages(weights[a:b])
                scores.append(model.score(model.evidence([p.score for p in passages], int(b - a))))
                found.append([{"start": p.start, "end": p.end, "weight": p.score} for p in passages if model.surprise(p.score, int(b - a)) > RARE])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(found, pa.list_(passage))], [id_col, "score", "passages"])

    rows = docs.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, score double, passages array<struct<start: long, end: long, weight: double>>")


def toxicity_of(text: Column, model: Model) -> Column:
    """The score of score_toxicity() as a column. Only the text goes through
    Python; all other columns of a row stay where they are."""

    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out = []
            for batch in slices(iter([pa.RecordBatch.from_arrays([column], ["text"])]), "text", 1 << 20):
                weights, bounds = model.weigh(batch.column(0))
                out += [model.score(model.evidence([p.score for p in top_passages(weights[a:b])], int(b - a))) for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.array(out, pa.float64())

    return F.arrow_udf(score, "double")(text)
