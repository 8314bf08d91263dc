"""Removal of passages that repeat anywhere in a corpus.

Every run of `window` words gets a Rabin-Karp hash; Spark counts equal hashes,
and repeated windows merge into the intervals to remove. Windows travel in
short runs: neighbours with the same anchor, which is the smallest hash among
the half-length word runs within a window. Equal windows have equal anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.bloom import BlockedBloom
from retailstar.llm.words import Words, hash_words, mix, slices, window_hashes

_BITS = 63  # of a signed 64-bit number that can mark hits


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    """Smallest of each `span` values in a row."""
    width = 1
    while width * 2 <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = span - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each window within one text, its anchor's hash and place."""
    size = (window + 1) // 2
    room = np.repeat(words.bounds[1:], np.diff(words.bounds))
    n = max(0, len(words.hashes) - window + 1)
    starts = np.flatnonzero(np.arange(n) + window <= room[:n])
    if not len(starts):
        return starts, np.zeros(0, np.uint64), starts
    pieces = np.full(len(words.hashes) - size + 1, np.iinfo(np.uint64).max, np.uint64)
    hashes, at = window_hashes(words, size)
    pieces[at] = hashes
    least = _sliding_minimum(pieces, window - size + 1)[starts]
    # The first place at or after a window's start that holds its anchor.
    place = np.full(len(starts), -1)
    for k in range(window - size, -1, -1):
        same = pieces[starts + k] == least
        place[same] = starts[same] + k
    return starts, least, place


def remove_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text", tidy: bool = True) -> DataFrame:
    """Remove each word covered by a window of words that also starts anywhere
    else, in the same text or another: one row for each input row with the id,
    `n_words`, `n_removed` and `kept`, the other words joined by single blanks.
    Without `tidy`, a text that loses nothing is kept as it stands.

    Windows are judged on the texts as given. Words are parted by ASCII white
    space and compared byte by byte (by 64-bit hashes). Null, empty and short
    texts lose nothing. Repeated rows are copies of each other and lose every
    word that a window covers.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("row", F.xxhash64("id", "text"))

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, anchors, place = _anchors(hash_words(batch.column(0)), window)
            _, first = np.unique(place, return_index=True)
            found, n = np.unique(anchors[first], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["anchor", "n"])

    # A window whose anchor stands in one place only can't repeat.
    counts = rows.select("text").mapInArrow(count_anchors, "anchor long, n long")
    repeated = BlockedBloom(counts.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1"), "anchor")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = hash_words(batch.column(1))
            starts, anchors, place = _anchors(words, window)
            hashes, _ = window_hashes(words, window)
            may = repeated.has(anchors) if len(anchors) else np.zeros(0, bool)
            starts, anchors, place, hashes = starts[may], anchors[may], place[may], hashes[may]
            if not len(starts):
                continue
            # What repeats within the slice is settled; one of each kind stands for the rest.
            _, first, kind, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            settled = n[kind] > 1
            stands = np.zeros(len(starts), bool)
            stands[first] = True
            heads = np.flatnonzero(np.diff(place, prepend=-1) | (np.diff(starts, prepend=-2) != 1))
            # A run's hits become the bits of one number, so longer runs are cut.
            within = starts - np.repeat(starts[heads], np.diff(np.append(heads, len(starts))))
            heads = np.flatnonzero(within % _BITS == 0)
            ends = np.append(heads, len(starts)).astype(np.int32)
            bits = np.where(settled, np.int64(1) << (starts - np.repeat(starts[heads], np.diff(ends))), 0)
            owner = words.owners()[starts[heads]]
            route = np.where(np.add.reduceat(stands, heads) > 0, anchors[heads], mix(heads.astype(np.uint64)))
            columns = [
                pa.array(route.view(np.int64)),
                batch.column(0).take(pa.array(owner)),
                pa.array(starts[heads] - words.bounds[owner]),
                pa.array(np.bitwise_or.reduceat(bits, heads)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64), mask=~stands)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["route", "row", "start", "settled", "windows"])

    sent = rows.select("row", "text").mapInArrow(runs, "route long, row long, start long, settled long, windows array<long>")
    each = sent.repartition("route").select("route", "row", "start", "settled", F.posexplode("windows").alias("k", "window"))
    each = each.withColumn("n", F.count("window").over(Window.partitionBy("route", "window")))
    hit = F.expr("case when n > 1 and window is not null then shiftleft(1L, k) else 0L end")
    marks = each.groupBy("route", "row", "start").agg(F.bit_or(hit.bitwiseOR(F.col("settled"))).alias("mask")).where("mask <> 0")
    hits = marks.groupBy("row").agg(F.collect_list(F.struct("start", "mask")).alias("hits"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                words = (text or "").encode().split()  # bytes split at ASCII white space only
                sizes.append(len(words))
                if found.is_valid:
                    start, mask = (found.values.field(i).to_numpy() for i in range(2))
                    edges = np.zeros(len(words) + 1, np.int64)
                    for k in range(min(window, _BITS)):
                        at = start[(mask >> k) & 1 == 1] + k
                        np.add.at(edges, at, 1)
                        np.add.at(edges, at + window, -1)
                    keep = np.cumsum(edges[:-1]) == 0
                    words = [words[i] for i in np.flatnonzero(keep)]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode() if tidy or removed[-1] else text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], [id_col, "n_words", "n_removed", "kept"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.join(hits, "row", "left").select("id", "text", "hits").mapInArrow(cut, f"`{id_col}` {kind}, n_words long, n_removed long, kept string")
