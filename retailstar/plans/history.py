"""Dated product versions, and sales valued at the version of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.conform import conform_lines
from ..operators.keys import assign_keys
from ..session import stage
from ..sources.warehouse import table_path


def product_versions(changes: DataFrame) -> DataFrame:
    """Versions without gaps or overlaps from dated changes in any order.

    Of several changes for one day the last delivered counts. A change that
    changes nothing belongs to the version before it. The newest version of a
    product has no ``valid_to``.
    """
    last = F.max_by(F.struct("product_category", "price"), "source_row").alias("now")
    days = changes.where("product_id is not null and valid_from is not null").groupBy("product_id", "valid_from").agg(last)
    by_day = Window.partitionBy("product_id").orderBy("valid_from")  # as many rows as a product has changes
    first = F.row_number().over(by_day) == 1
    changed = days.withColumn("new", first | ~F.col("now").eqNullSafe(F.lag("now").over(by_day))).where("new")
    until = F.date_sub(F.lead("valid_from").over(by_day), 1)
    return changed.select("product_id", "valid_from", until.alias("valid_to"), "now.*")


def load_product_history(spark: SparkSession, root: str, changes: DataFrame, lines: DataFrame,
                         customers: DataFrame) -> DataFrame:
    """Write the versions (``product_version``), the sales at the price of
    their day (``version_sales``) and sales dated before their product's first
    version (``version_quarantine``) to new tables below ``root``. Returns
    each version with its sales, read back from them."""
    versions = assign_keys(product_versions(changes), ["product_id", "valid_from"], "version_sk")
    versions.write.parquet(table_path(root, "product_version"))
    versions = spark.read.parquet(table_path(root, "product_version"))

    valid = conform_lines(lines).where(F.col("status") == "ok").join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    known = versions.groupBy("product_id").agg(F.min("valid_from").alias("known_from"))
    sales = valid.select("order_id", "customer_id", "product_id", "quantity", "sale_date", "ingested_at").join(known, "product_id")
    sales = stage(sales, "dated-sales")
    early = F.col("sale_date") < F.col("known_from")
    sales.where(early).drop("known_from").withColumn("reason", F.lit("before_first_version")).write.parquet(table_path(root, "version_quarantine"))

    dated = versions.select("version_sk", "product_id", "price", "valid_from", F.coalesce("valid_to", F.lit("9999-12-31").cast("date")).alias("until"))
    at = (F.col("s.product_id") == F.col("v.product_id")) & F.col("sale_date").between(F.col("valid_from"), F.col("until"))
    facts = sales.where(~early).alias("s").join(dated.alias("v"), at).select(
        "order_id", "customer_id", "version_sk", "sale_date", "quantity",
        (F.col("quantity") * F.col("price")).cast("decimal(22,2)").alias("revenue"))
    facts.write.parquet(table_path(root, "version_sales"))

    sums = spark.read.parquet(table_path(root, "version_sales")).groupBy("version_sk").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
    zero = {"sales": "bigint", "units": "bigint", "revenue": "decimal(22,2)"}
    return versions.join(sums, "version_sk", "left").select(
        "product_id", "valid_from", "valid_to", "product_category", "price",
        *(F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in zero.items()))
