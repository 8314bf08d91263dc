"""Surrogate keys: consecutive numbers 1, 2, 3 … in a stated order,
continuing from a stored maximum.

A global ``row_number`` would run in a single task.  Instead the rows are
range-partitioned on the order, sorted within each partition and tagged with
their position; that tagged frame is written once to the shared checkpoint
folder, so the sampled range bounds and positions can never change if a task
is retried.  Each partition's count (one small row per partition) gives the
offset of its first row, and the key is offset + position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage

# monotonically_increasing_id puts the partition index in the upper bits and
# the row's position within its partition in the lower 33 bits.
_POSITION_BITS = 33


def _ordering(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def assign_keys(rows: DataFrame, order: list[str | Column], key: str, start: int = 0,
                num_partitions: int | None = None, columns: list[str] | None = None) -> DataFrame:
    """Add ``key`` numbering ``rows`` start+1, start+2 … in ``order``.

    ``order`` must be a total order over distinct rows (rows equal in every
    order column must be interchangeable), which makes the numbering
    deterministic.  Work is spread over ``num_partitions`` range partitions
    (default: the shuffle partition count).  Only ``columns`` (default: all) are
    kept, which spares writing those that just give the order.
    """
    spark = rows.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _ordering(order)
    tagged = stage(rows.repartitionByRange(n, *cols)
                   .sortWithinPartitions(*cols)
                   .withColumn("_row_tag", F.monotonically_increasing_id())
                   .select("_row_tag", *(columns or rows.columns)), "keys")
    part = F.shiftright(F.col("_row_tag"), _POSITION_BITS)
    tagged = tagged.withColumns({
        "_part": part,
        "_pos": F.col("_row_tag") - F.shiftleft(part, _POSITION_BITS),
    })
    # One row per partition: a bounded, tiny table, safe to order in one task
    # and to broadcast.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .select("_part", "_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(key, (F.lit(start) + F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
            .drop("_row_tag", "_part", "_pos", "_offset"))


def assign_keys_small(rows: DataFrame, order: list[str | Column], key: str,
                      start: int = 0) -> DataFrame:
    """Numbering for tables whose size has a fixed bound (calendar days, the
    store and supplier lists): one ordered window, no checkpoint."""
    w = Window.orderBy(*_ordering(order))
    return rows.withColumn(key, (F.lit(start) + F.row_number().over(w)).cast("bigint"))


def stored_max(table: DataFrame | None, key: str) -> int:
    """Largest key already issued in a stored table, 0 when it is empty."""
    if table is None:
        return 0
    value = table.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0
