"""Exact copies of texts, whatever their white space.

Each text has a 64-bit key, the hash of its characters without white space.
Most keys occur once, and nothing more is read for them. The texts of the
other keys are compared byte by byte; texts that only share a key form a
chain of separate entries under it. The entries lie in an extendible-hash
index on shared files: a directory maps the first bits of a key to a bucket,
so a bucket is a range of keys; where a bucket is overfull, the directory
doubles and the bucket splits. The task that owns a bucket answers all texts
of its key range.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.session import scratch_path, stage


def without_blanks(text: Column) -> Column:
    """The text without ASCII white space."""
    return F.translate(text, " \t\n\x0b\x0c\r", "")


def _slot(depth: int) -> Column:
    """The first `depth` bits of a key."""
    return F.shiftrightunsigned("key", 64 - depth)


def directory(entries: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Slots of an extendible-hash directory over the column `key`: `slot`
    (first bits of a key) and `bucket`, and how many bits a slot has.

    Starts with as many slots as evenly spread keys need. Entries of one key
    are a chain and can't be split, so such a bucket may be overfull.
    """
    depth = max(1, math.ceil(math.log2(max(1, entries.count()) / capacity)))
    left, done = entries.select("key"), []
    while True:
        sizes = left.groupBy(_slot(depth).alias("slot")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        sizes = stage(sizes.select("slot", ((F.col("n") > capacity) & (F.col("low") < F.col("high"))).alias("overfull")), "buckets")
        done.append((depth, sizes.where("not overfull").select("slot")))
        overfull = sizes.where("overfull").select(F.col("slot").alias("full"))
        if overfull.isEmpty():
            break
        left = left.join(overfull, _slot(depth) == F.col("full"), "left_semi")
        depth += 1
    # A bucket that was not split as often as others has several slots.
    spread = (
        slots.select(F.concat_ws("/", F.lit(own), "slot").alias("bucket"), F.explode(F.sequence(F.shiftleft("slot", depth - own), F.shiftleft(F.col("slot") + 1, depth - own) - 1)).alias("slot"))
        for own, slots in done
    )
    return reduce(DataFrame.union, spread).select("slot", "bucket"), depth


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1_000_000, key_bits: int = 64) -> DataFrame:
    """Group equal texts: for each row the id, `keep_id` (the row that stays:
    the longest original text, then the smallest id), `group_size` and
    `digest` (SHA-256 of the text without white space, lowercase hex).

    A null text is empty, and all empty texts are equal. Repeated rows count
    as often as they occur; a null id comes before all others. A bucket holds
    at most `capacity` entries. Fewer `key_bits` make more texts share a key.
    """
    given = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.char_length(given).alias("size"), without_blanks(given).alias("plain"))
    texts = texts.withColumn("key", F.shiftleft(F.shiftrightunsigned(F.xxhash64("plain"), 64 - key_bits), 64 - key_bits))
    rows = stage(texts.select("id", "key", F.sha2("plain", 256).alias("digest")), "keys")
    # Staged, so that Spark knows their size and moves no text if they are few.
    repeated = stage(rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated")
    longest = F.min(F.struct(-F.col("size"), "id"))
    groups = texts.join(repeated, "key", "left_semi").groupBy("key", "plain").agg(F.count("*").alias("group_size"), longest.alias("first"))
    entries = stage(groups.select("key", F.sha2("plain", 256).alias("digest"), "group_size", F.col("first.id").alias("keep_id")), "entries")

    slots, depth = directory(entries, capacity)
    slots = stage(slots, "directory")
    path = scratch_path(docs.sparkSession, "copies")
    filed = entries.withColumn("slot", _slot(depth)).join(slots, "slot").drop("slot")
    filed.repartition("bucket").sortWithinPartitions("bucket", "key").write.parquet(path)
    index = docs.sparkSession.read.parquet(path)

    # Groups that hold a thousandth of all rows are a thousand at most. Their rows stay where they are.
    large = F.broadcast(index.where(F.col("group_size") * 1000 >= rows.count()).drop("bucket"))
    found = rows.join(large, ["key", "digest"]).select("id", "keep_id", "group_size", "digest")
    others = rows.join(large, ["key", "digest"], "left_anti").withColumn("slot", _slot(depth)).join(slots, "slot", "left")
    answered = others.join(index, ["bucket", "key", "digest"], "left")
    single = F.col("group_size").isNull()
    answered = answered.select("id", F.when(single, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), "digest")
    return found.union(answered).withColumnRenamed("id", id_col)
