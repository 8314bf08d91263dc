"""A blocked Bloom filter that Spark builds and tasks probe."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.session import stage

_WORDS = 8  # 64-bit words in a block; a key sets one bit in each


class BlockedBloom:
    """A set of scattered 64-bit keys that may take absent keys for present
    ones, never the reverse. Its size is bounded by `most_bytes` whatever the
    key count; beyond that only more absent keys pass."""

    def __init__(self, keys: DataFrame, column: str, bits_per_key: int = 16, most_bytes: int = 32 << 20) -> None:
        keys = stage(keys.select(F.col(column).alias("key")), "keys")
        wanted = math.ceil(keys.count() * bits_per_key / (64 * _WORDS))
        self.blocks = min(most_bytes // (8 * _WORDS), wanted) | 1
        masks = [F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {16 + 6 * i}) & 63 as int))")).alias(f"w{i}") for i in range(_WORDS)]
        blocks = keys.groupBy(F.pmod("key", F.lit(self.blocks)).alias("block")).agg(*masks).toArrow()
        self.table = np.zeros((self.blocks, _WORDS), np.uint64)
        for batch in blocks.to_batches():  # columns of numbers: rows as Python objects would take ten times the memory
            at = batch.column(0).to_numpy()
            for i in range(_WORDS):
                self.table[at, i] = batch.column(i + 1).to_numpy().view(np.uint64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each 64-bit key may be in the set."""
        bits = keys.view(np.uint64) >> np.uint64(16)
        block = np.mod(keys.view(np.int64), self.blocks)
        there = np.ones(len(keys), bool)
        for i in range(_WORDS):
            word = self.table[block, i] >> ((bits >> np.uint64(6 * i)) & np.uint64(63))
            there &= (word & np.uint64(1)).astype(bool)
        return there

    def passes(self, key: Column) -> Column:
        """Whether a key column's value may be in the set."""

        @F.pandas_udf("boolean")
        def probe(keys: pd.Series) -> pd.Series:
            return pd.Series(self.has(keys.to_numpy(np.int64)))

        return probe(key)
