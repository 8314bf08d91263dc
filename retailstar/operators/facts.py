"""The sales fact: one row per sale, pointing at the five dimensions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import line_revenue
from .keys import assign_keys

FACT_COLUMNS = ["sales_sk", "order_id", "customer_sk", "product_sk", "date_sk",
                "store_sk", "supplier_sk", "quantity", "total_revenue", "year"]

# Order in which sales are numbered; rows equal in all of these are identical
# lines and interchangeable.
FACT_ORDER = ["ingested_at", "order_id", "product_id", "quantity", "customer_id",
              "sale_date", "total_revenue"]


# Surrogate key of each dimension, with its table, its natural key there and
# the column of the sales that holds that.
LOOKUPS = {
    "customer_sk": ("dim_customer", "customer_id", "customer_id"),
    "product_sk": ("dim_product", "product_id", "product_id"),
    "date_sk": ("dim_date", "date", "sale_date"),
    "store_sk": ("dim_store", "store_id", "store_id"),
    "supplier_sk": ("dim_supplier", "supplier_id", "supplier_id"),
}


def resolve_keys(sales: DataFrame, dims: dict[str, DataFrame], keys: Iterable[str] = tuple(LOOKUPS)) -> DataFrame:
    """Add surrogate keys (all five unless told which) with equi-joins.

    Customer and product are joined as Spark sees fit (broadcast when small,
    shuffled otherwise); date, store and supplier dimensions have a fixed
    bound and are small.  Every sale finds its members because the dimensions
    were written from the same sales first.
    """
    for key, (table, natural, column) in LOOKUPS.items():
        if key in keys:
            sales = sales.join(dims[table].select(F.col(natural).alias(column), key), column)
    return sales


def fact_rows(sales: DataFrame, dims: dict[str, DataFrame], keep: tuple[str, ...] = (),
              products: DataFrame | None = None) -> DataFrame:
    """Unnumbered fact rows, keeping the ordering columns for numbering and
    any ``keep`` columns of the sales (such as a load id).

    Sales that lack revenue, store and supplier take them from ``products``,
    the current product master. The keys of stores and suppliers are then looked up once
    per product, and sales carry less on their way to the customers.
    """
    if products is None:
        resolved = resolve_keys(sales, dims)
    else:
        offered = resolve_keys(products.select("product_id", "price", "store_id", "supplier_id"), dims,
                               ("product_sk", "store_sk", "supplier_sk"))
        # Dealt out anew, so that the partition of a hot product can be split.
        resolved = resolve_keys(sales, dims, ("customer_sk",)).join(offered.hint("rebalance"), "product_id")
        resolved = resolve_keys(resolved, dims, ("date_sk",)).withColumn("total_revenue", line_revenue("quantity", "price"))
    return resolved.select(
        "order_id", "customer_sk", "product_sk", "date_sk", "store_sk", "supplier_sk",
        "quantity", "total_revenue", F.year("sale_date").alias("year"),
        "ingested_at", "product_id", "customer_id", "sale_date", *keep)


def number_facts(rows: DataFrame, start: int = 0, keep: tuple[str, ...] = (),
                 num_partitions: int | None = None) -> DataFrame:
    """Give each fact row its ``sales_sk`` in arrival order, after ``start``."""
    columns = [c for c in FACT_COLUMNS if c != "sales_sk"] + list(keep)
    return assign_keys(rows, FACT_ORDER, "sales_sk", start, num_partitions, columns).select(*FACT_COLUMNS, *keep)
