"""Dimension members derived from sales, and the insert-if-absent sink rule.

Each dimension holds one row per natural key occurring in sales.  Members are
numbered by first arrival: the earliest ``ingested_at`` among their sales,
ties broken by the natural key.  Attributes come from the current master row
(customer, product), from the calendar (date), or from the earliest sale
(store and supplier names: the name on the earliest sale, the smallest
non-null name if several earliest sales disagree).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import calendar_columns
from ..sources import schemas
from .keys import assign_keys, assign_keys_small


@dataclass(frozen=True)
class Dimension:
    """A dimension table: its surrogate key, natural key and attributes."""

    table: str
    key: str
    natural_key: str
    attributes: tuple[str, ...]
    bounded: bool  # True when the member count has a fixed bound

    @property
    def columns(self) -> list[str]:
        return [self.key, self.natural_key, *self.attributes]


DIM_CUSTOMER = Dimension("dim_customer", "customer_sk", "customer_id",
                         tuple(schemas.CUSTOMER_ATTRIBUTES), bounded=False)
DIM_PRODUCT = Dimension("dim_product", "product_sk", "product_id",
                        ("product_category", "price"), bounded=False)
DIM_DATE = Dimension("dim_date", "date_sk", "date",
                     ("year", "month", "day", "quarter", "day_of_week", "day_name",
                      "day_type", "month_name"), bounded=True)
DIM_STORE = Dimension("dim_store", "store_sk", "store_id", ("store_name",), bounded=True)
DIM_SUPPLIER = Dimension("dim_supplier", "supplier_sk", "supplier_id", ("supplier_name",),
                         bounded=True)

DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, DIM_STORE, DIM_SUPPLIER)


def _first_name(name: str):
    """Name on the earliest sale; smallest non-null name among equal-earliest."""
    return F.min_by(F.col(name), F.struct(F.col("ingested_at"), F.col(name).isNull(),
                                          F.col(name))).alias(name)


def member_rows(sales: DataFrame, dim: Dimension) -> DataFrame:
    """Distinct members of ``dim`` in ``sales`` with ``first_seen`` and
    attributes, not yet numbered.

    Aggregation is partial on the map side, so a hot customer or product
    contributes one row per task before the shuffle.  Attributes are grouping
    keys: hash aggregation takes text there, while an aggregate over text
    would sort all sales.
    """
    first_seen = F.min("ingested_at").alias("first_seen")
    if dim is DIM_DATE:
        days = sales.groupBy(F.col("sale_date").alias("date")).agg(first_seen)
        return days.withColumns(calendar_columns("date"))
    if dim in (DIM_STORE, DIM_SUPPLIER):
        name = dim.attributes[0]
        names = sales.groupBy(dim.natural_key, name).agg(F.min("ingested_at").alias("ingested_at"))
        return names.groupBy(dim.natural_key).agg(first_seen, _first_name(name))
    # Customer and product attributes come from the current master row, so
    # they are equal on all of a member's sales.
    members = sales.groupBy(dim.natural_key, *dim.attributes).agg(first_seen)
    return members.select(dim.natural_key, "first_seen", *dim.attributes)


def number_members(members: DataFrame, dim: Dimension, start: int = 0) -> DataFrame:
    """Number members by first arrival, continuing after ``start``."""
    order = ["first_seen", dim.natural_key]
    if dim.bounded:
        numbered = assign_keys_small(members, order, dim.key, start)
    else:
        numbered = assign_keys(members, order, dim.key, start)
    return numbered.select(*dim.columns, "first_seen")


def build_dimension(sales: DataFrame, dim: Dimension) -> DataFrame:
    """A complete dimension for one set of sales (a first load)."""
    return number_members(member_rows(sales, dim), dim)


def new_members(candidates: DataFrame, stored: DataFrame, dim: Dimension) -> DataFrame:
    """Candidate members whose natural key is not stored yet (an anti join)."""
    return candidates.join(stored.select(dim.natural_key), dim.natural_key, "left_anti")


def insert_if_absent(stored: DataFrame | None, sales: DataFrame, dim: Dimension,
                     start: int) -> DataFrame:
    """Rows to append to a stored dimension: unseen keys only, numbered after
    ``start``.  Stored rows, their attributes and their keys never change, so
    a product keeps its first-loaded price."""
    candidates = member_rows(sales, dim)
    if stored is not None:
        candidates = new_members(candidates, stored, dim)
    return number_members(candidates, dim, start)
