"""Master-data preparation: one current row per key, and defaults for absent
attribute columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import schemas


def latest_by_key(master: DataFrame, key: str, order: str = "source_row") -> DataFrame:
    """Keep, for each key, the whole row with the highest ``order`` value.

    The row is taken whole, nulls included: an older version never fills a
    gap in the newest one.  ``max_by`` aggregates partially on the map side,
    so a key with many versions never gathers them in one task.
    """
    others = [c for c in master.columns if c != key]
    return (master.groupBy(key)
            .agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in others]))


def earliest_by_key(master: DataFrame, key: str, order: str = "source_row") -> DataFrame:
    """Keep, for each key, the whole row with the lowest ``order`` value."""
    others = [c for c in master.columns if c != key]
    return (master.groupBy(key)
            .agg(F.min_by(F.struct(*others), F.col(order)).alias("_row"))
            .select(key, *[F.col(f"_row.{c}").alias(c) for c in others]))


def latest_customers(customers: DataFrame) -> DataFrame:
    """Current customer master: one row per customer_id, last version wins;
    absent attribute columns take their defaults."""
    return with_default_columns(latest_by_key(customers, "customer_id")).select(
        "customer_id", *schemas.CUSTOMER_ATTRIBUTES, "source_row")


def latest_products(products: DataFrame) -> DataFrame:
    """Current product master: one row per exact product_id, last version wins;
    absent attribute columns take their defaults."""
    return with_default_columns(latest_by_key(products, "product_id")).select(
        "product_id", *schemas.PRODUCT_ATTRIBUTES, "source_row")


_TYPES = {f.name: f.dataType for f in
          list(schemas.CUSTOMER_MASTER.fields) + list(schemas.PRODUCT_MASTER.fields)}


def with_default_columns(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Add each absent attribute column with its fixed default.

    Only a column missing from the frame is defaulted; a null cell in a
    present column stays null.
    """
    values = schemas.ABSENT_COLUMN_DEFAULTS if defaults is None else defaults
    present = set(df.columns)
    added = {name: F.lit(value).cast(_TYPES[name]) if name in _TYPES else F.lit(value)
             for name, value in values.items() if name not in present}
    return df.withColumns(added) if added else df
