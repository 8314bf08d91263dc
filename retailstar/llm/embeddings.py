"""Near-duplicate vectors by random-hyperplane hashing."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.components import connected_components
from retailstar.session import stage


def tables_for(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits of a signature and number of tables. Bits grow with the logarithm
    of the rows, so unrelated vectors rarely share a bucket; tables follow so
    that a pair right at the threshold is found with probability `recall`."""
    bits = min(60, max(8, math.ceil(math.log2(rows + 1))))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same)) if same < 1 else 1


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, recall: float = 0.98, block: int = 1000, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 7) -> DataFrame:
    """Link vectors whose cosine is at least `cosine`: one row for each input
    row with the id, `n_links` (other vectors linked to it directly) and
    `component_id` (the smallest id reachable by links, itself included).

    Equal vectors are compared once and counted as often as they occur.
    Candidates share a signature in one of several tables; their cosine is
    computed in double precision. A large bucket is compared in pairs of
    blocks spread over tasks, never cut. Vectors that are null, empty, zero or
    hold null or non-finite components link with nothing, like vectors of
    different lengths. Rows with a null id get no links and a null component.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = F.col("id").isNotNull() & F.exists("v", lambda x: x != 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    classes = stage(rows.where(usable).groupBy("v").agg(F.min("id").alias("rep"), F.count("*").alias("members")), "vectors")
    bits, tables = tables_for(classes.count(), cosine, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            values = np.empty(batch.num_rows, object)
            values[:] = [np.asarray(v, float) for v in batch.column(0).to_pylist()]
            signatures = np.zeros((batch.num_rows, tables), np.int64)
            sizes = np.array([len(v) for v in values])
            for size in set(sizes.tolist()):
                planes = np.random.default_rng([seed, size]).standard_normal((size, tables * bits))
                at = np.flatnonzero(sizes == size)
                signatures[at] = ((np.stack(values[at]) @ planes > 0).reshape(len(at), tables, bits) * weights).sum(2)
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * tables)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(signatures.ravel()))], [*batch.schema.names, "signs"])

    signed = stage(classes.mapInArrow(sign, "v array<double>, rep long, members long, signs array<long>"), "signed")
    places = signed.select("rep", F.size("v").alias("width"), F.posexplode("signs").alias("t", "sign"))
    bucket = ["width", "t", "sign"]
    sizes = places.groupBy(bucket).count().where("count > 1")
    # A vector goes to every pair of blocks that its own block is in.
    blocks = F.ceil(F.col("count") / block).cast("int")
    own = F.pmod(F.xxhash64("rep"), "blocks").cast("int")
    met = (
        places.join(sizes, bucket)
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .select("rep", *bucket, "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .withColumn("meeting", F.xxhash64(*bucket, "low", "high"))
        .select("rep", "t", "own", "low", "high", "meeting")
    )
    met = stage(met, "meetings")
    packs = max(1, met.count() // (4 * block))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, part in group.groupby("meeting", sort=False):
            values = np.stack(part["v"].to_numpy())
            values = values / np.abs(values).max(1, keepdims=True)
            values /= np.sqrt((values * values).sum(1, keepdims=True))
            linked = values @ values.T >= cosine
            np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            rep, members, own = (part[c].to_numpy() for c in ("rep", "members", "own"))
            t = int(part["t"].iloc[0])
            low, high = part["low"].iloc[0], part["high"].iloc[0]
            if low != high:
                linked &= own[:, None] != own[None, :]
            # Each pair counts in the first table that brings it together.
            signs = np.stack(part["signs"].to_numpy())
            counted = linked.copy()
            for earlier in range(t):
                counted &= signs[:, None, earlier] != signs[None, :, earlier]
            label = rep.copy()
            while True:
                least = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(1))
                if (least == label).all():
                    break
                label = least
            at = np.flatnonzero(linked.any(1))
            out.append(pd.DataFrame({"a": rep[at], "b": label[at], "links": (counted * members[None, :]).sum(1)[at]}))
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": [], "links": []}).astype("int64")

    found = stage(
        met.join(signed, "rep").groupBy(F.pmod("meeting", F.lit(packs)).alias("pack")).applyInPandas(compare, "a long, b long, links long"),
        "vector_links",
    )
    linked = classes.join(found.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links")), "rep", "left")
    linked = linked.join(connected_components(found).withColumnRenamed("node", "rep"), "rep", "left")
    summary = linked.select("v", (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("n"), F.coalesce("component", "rep").alias("c"))
    joined = rows.withColumn("key", F.when(usable, F.col("v"))).join(summary.withColumnRenamed("v", "key"), "key", "left")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("c", "id").cast("long").alias("component_id"))
