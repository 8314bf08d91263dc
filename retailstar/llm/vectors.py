"""Vectors as whole numbers, so that products, distances and means are exact."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scaled components stay below this, so that 64-bit sums over some hundred of them can't overflow.
LIMIT = 1 << 27


def whole_numbers(vector: Column | str, scale: int) -> Column:
    """Each component times `scale`, rounded down, as array<int>. Null for a
    vector that is null or has a component that is null, not finite or, once
    scaled, beyond `LIMIT`."""
    given = (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    usable = F.forall(given, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf) & (F.abs(x * scale) < LIMIT))
    return F.when(usable, F.transform(given, lambda x: F.floor(x * scale).cast("int")))


def matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of 64-bit integers."""
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)
