"""Near-duplicate texts by an exact Jaccard join over word n-grams.

Two texts that are similar enough must share one of their rarest n-grams, so
texts meet only on a short prefix of their n-grams, rarest first. Length,
position and suffix bounds drop most chance meetings, and each remaining pair
is verified once on the whole sets. Equal sets are handled as one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.bloom import BlockedBloom
from retailstar.llm.components import connected_components
from retailstar.llm.words import distinct, hash_words, mix, slices, window_hashes
from retailstar.session import stage

_PARTS = 64  # of the hash range, each with 64 cells, for the suffix bound
_PLACE = ("node", "n", "place", "before")  # where a text has an n-gram


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of all texts, text by text in ascending order, and
    where each text's begin and end."""
    words = hash_words(texts, lower=True)
    grams, starts = window_hashes(words, size)
    owner = words.owners()[starts]
    lengths = np.diff(words.bounds)
    for n in range(1, size):  # a shorter text is one n-gram
        short, at = window_hashes(words, n)
        own = words.owners()[at]
        whole = lengths[own] == n
        grams, owner = np.append(grams, mix(short[whole] + np.uint64(n))), np.append(owner, own[whole])
    owner, grams, _ = distinct(owner, grams)
    return grams, np.searchsorted(owner, np.arange(len(texts) + 1))


def _names(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash that names each set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams.copy()))])
    return mix((sums[bounds[1:]] - sums[bounds[:-1]]) ^ np.diff(bounds).astype(np.uint64)).view(np.int64)


def _odd_cells(grams: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """For each text, `_PARTS` bit masks of the hash range's cells that hold an
    odd number of its n-grams, which come text by text in ascending order."""
    masks = np.zeros(texts * _PARTS, np.uint64)
    part = owner * _PARTS + (grams >> np.uint64(58)).astype(np.int64)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    if len(first):
        cells = np.uint64(1) << ((grams >> np.uint64(52)) & np.uint64(63))
        masks[part[first]] = np.bitwise_xor.reduceat(cells, first)
    return masks.view(np.int64)


def link_similar_texts(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link texts whose sets of `size`-word shingles have a Jaccard similarity
    of at least `percent` / 100: one row for each input row with the id,
    `n_shingles` and `component_id`, the smallest id reachable by links.

    Words are parted by ASCII white space; A-Z count as a-z. A text with fewer
    words is one shingle. Null texts and texts without words have no shingles
    and link with nothing. Rows that repeat an id each get a row. Rows with a
    null id take part; a component of such rows alone has a null id.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            grams, bounds = _sets(batch.column(1), size)
            drawn = (grams & np.uint64(3)) == 0
            ends = np.concatenate([[0], np.cumsum(drawn)])[bounds].astype(np.int32)
            sample = pa.ListArray.from_arrays(pa.array(ends), pa.array(grams[drawn].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(bounds)), pa.array(_names(grams, bounds)), sample], ["id", "n", "node", "drawn"])

    texts = stage(rows.mapInArrow(describe, f"id {kind}, n long, node long, drawn array<long>"), "texts")
    # A partner holds all but a few of a text's shingles, so also most of any
    # part of them: texts whose drawn quarter is mostly unique have none.
    drawn = texts.select("node", F.explode("drawn").alias("gram"))
    shared = BlockedBloom(drawn.groupBy("gram").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b"), "gram")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            grams, bounds = _sets(batch.column(0), size)
            n, names = np.diff(bounds), _names(grams, bounds)
            drawn = (grams & np.uint64(3)) == 0
            alone = np.zeros(len(grams), np.int64)
            alone[drawn] = ~shared.has(grams[drawn])
            missing = np.diff(np.concatenate([[0], np.cumsum(alone)])[bounds])
            _, first = np.unique(names, return_index=True)
            chosen = np.intersect1d(first, np.flatnonzero((n > 0) & (100 * missing <= (100 - percent) * n)))
            keep = np.repeat(np.isin(np.arange(len(n)), chosen), n)
            odd = _odd_cells(grams[keep], np.repeat(np.arange(len(chosen)), n[chosen]), len(chosen))
            columns = [
                pa.array(names[chosen]),
                pa.array(n[chosen]),
                pa.ListArray.from_arrays(pa.array(np.arange(len(chosen) + 1, dtype=np.int32) * _PARTS), pa.array(odd)),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n[chosen])]).astype(np.int32)), pa.array(grams[keep].view(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["node", "n", "odd", "grams"])

    chosen = rows.select("text").mapInArrow(select, "node long, n long, odd array<long>, grams array<long>")
    sets = stage(chosen.dropDuplicates(["node"]), "sets")
    prefixes = stage(_prefixes(sets, percent), "prefixes")

    # Texts first meet one hub for each n-gram: the text that shares most with
    # all others, such as the original of edited copies, then a different one
    # for each. Where that connects all texts with an n-gram,
    # no pair is left to test; all others that are still apart meet.
    links, left = None, prefixes.withColumn("component", F.col("node"))
    for hub in (-F.col("shared"), F.xxhash64("gram", "node")):
        hubs = left.groupBy("gram").agg(F.min_by(F.struct(*_PLACE, "component"), F.struct(hub, "node")).alias("hub"))
        hubs = hubs.select("gram", *(F.col(f"hub.{c}").alias(f"{c}_b") for c in (*_PLACE, "component")))
        star = left.select("gram", F.col("component").alias("component_a"), *_side("a")).join(hubs, "gram")
        found = _verified(_pairs(star.where((F.col("component_a") != F.col("component_b")) & _may_link(percent))), sets, percent)
        links = stage(found if links is None else links.union(found), "links")
        placed = prefixes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
        split = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("gram")
        left = stage(placed.join(split, "gram", "left_semi"), "left")
    left = left.join(sets.select("node", "odd"), "node")
    one, two = (left.select("gram", F.col("component").alias(f"component_{x}"), F.col("odd").alias(f"odd_{x}"), *_side(x)) for x in "ab")
    allowed = F.when((F.col("component_a") < F.col("component_b")) & _may_link(percent), _suffixes_allow(percent)).otherwise(False)
    apart = one.join(two.withColumnRenamed("gram", "met"), (F.col("gram") == F.col("met")) & allowed)
    links = links.union(_verified(_pairs(apart), sets, percent))

    nodes = connected_components(links)
    own = texts.select("id", "n", "node")
    # A component is named by its smallest document id.
    ids = own.where("n > 0").groupBy("node").agg(F.min("id").alias("id")).join(nodes, "node", "left")
    ids = ids.withColumn("component", F.coalesce("component", "node"))
    names = ids.join(ids.groupBy("component").agg(F.min("id").alias("component_id")), "component").select("node", "component_id")
    named = own.withColumn("node", F.when(F.col("n") > 0, F.col("node"))).join(names, "node", "left")
    return named.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def _side(side: str) -> list[Column]:
    return [F.col(c).alias(f"{c}_{side}") for c in _PLACE]


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The n-grams that a text must share with any partner, by their place in
    its order from rare to frequent: `gram`, `node`, `n`, `place`, and the
    n-gram `before` it. Those that no other text has come first and are left out.
    `shared` is in how many texts the text's n-grams are on average."""
    grams = sets.select("node", "n", F.explode("grams").alias("gram"))
    frequent = grams.groupBy("gram").agg(F.count("*").alias("texts")).where("texts > 1")
    ranked = grams.join(frequent, "gram").groupBy("node", "n").agg(
        F.sort_array(F.collect_list(F.struct("texts", "gram"))).alias("ranked"), (F.sum("texts") / F.col("n")).alias("shared"))
    alone = (F.col("n") - F.size("ranked")).cast("int")
    length = (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int")
    first = F.slice("ranked", F.lit(1), F.greatest(F.lit(0), length - alone))
    listed = ranked.select("node", "n", "shared", alone.alias("alone"), first.alias("first")).select("*", F.posexplode("first").alias("k", "met"))
    before = F.when(F.col("k") > 0, F.get("first", F.col("k") - 1)["gram"])
    return listed.select("met.gram", "node", "n", (F.col("k") + F.col("alone")).alias("place"), before.alias("before"), "shared")


def _may_link(percent: int) -> Column:
    """Whether two texts' lengths, and the places of an n-gram as the first
    that they share, allow a link. Every linked pair passes at its first one;
    after equal n-grams it can't be the first."""
    after = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    near = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    first = F.coalesce(F.col("before_a") != F.col("before_b"), F.lit(True))
    return (F.col("node_a") != F.col("node_b")) & first & near & ((100 + percent) * after >= percent * (F.col("n_a") + F.col("n_b")))


def _suffixes_allow(percent: int) -> Column:
    """Whether two sets could be similar enough: each cell of the hash range
    with an odd number of one's n-grams and an even number of the other's
    holds an n-gram that only one of them has."""
    differ = F.aggregate(F.zip_with("odd_a", "odd_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    return (100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b"))


def _pairs(met: DataFrame) -> DataFrame:
    return met.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("odd").alias("odd_a"), F.col("grams").alias("grams_a"))
    two = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("odd").alias("odd_b"), F.col("grams").alias("grams_b"))
    both = pairs.join(one, "a").join(two, "b")
    enough = percent * (F.col("n_a") + F.col("n_b"))
    same = (100 + percent) * F.size(F.array_intersect("grams_a", "grams_b")) >= enough
    return both.where(F.when(_suffixes_allow(percent), same).otherwise(False)).select("a", "b")
