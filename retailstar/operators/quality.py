"""Data-quality checks and summaries of a star schema.

The warehouse is plain Parquet, which enforces no key or length rule, so the
rules are checked as distributed aggregations instead: one row per (table,
rule) with its violation count, zero when clean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import ratio
from ..sources.schemas import TEXT_LIMITS
from ..sources.warehouse import Warehouse

PRIMARY_KEYS = {"dim_customer": "customer_sk", "dim_product": "product_sk",
                "dim_date": "date_sk", "dim_store": "store_sk",
                "dim_supplier": "supplier_sk", "fact_sales": "sales_sk"}
NATURAL_KEYS = {"dim_customer": "customer_id", "dim_product": "product_id",
                "dim_date": "date", "dim_store": "store_id", "dim_supplier": "supplier_id"}
REQUIRED = {
    "dim_customer": ["customer_sk", "customer_id"],
    "dim_product": ["product_sk", "product_id"],
    "dim_date": ["date_sk", "date", "year", "month", "day", "quarter", "day_of_week"],
    "dim_store": ["store_sk", "store_id"],
    "dim_supplier": ["supplier_sk", "supplier_id"],
    "fact_sales": ["sales_sk", "order_id", "customer_sk", "product_sk", "date_sk", "store_sk",
                   "supplier_sk", "quantity", "total_revenue"],
}
FOREIGN_KEYS = [("fk_customer", "customer_sk", "dim_customer"),
                ("fk_product", "product_sk", "dim_product"),
                ("fk_date", "date_sk", "dim_date"),
                ("fk_store", "store_sk", "dim_store"),
                ("fk_supplier", "supplier_sk", "dim_supplier")]
# Placeholder written for an absent attribute; exempt from length limits.
EXEMPT_TEXT = "Unknown"


def _rule(table: str, rule: str, violations: DataFrame) -> DataFrame:
    """Wrap a one-row count as (table_name, rule, violations)."""
    return violations.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                             F.col("violations").cast("bigint"))


def _duplicated_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is null or occurs more than once."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("_n") > 1),
                                               F.col("_n"))), F.lit(0)).alias("violations"))


def _repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs more than once."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))
                       .alias("violations"))


def check_constraints(wh: Warehouse) -> DataFrame:
    """Violations of every key, uniqueness, not-null, length and foreign-key
    rule of the star schema."""
    tables = wh.tables()
    checks = []
    for table, key in PRIMARY_KEYS.items():
        checks.append(_rule(table, "primary_key", _duplicated_rows(tables[table], key)))
    for table, key in NATURAL_KEYS.items():
        checks.append(_rule(table, "unique_natural_key", _repeated_rows(tables[table], key)))
    for table, cols in REQUIRED.items():
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        checks.append(_rule(table, "not_null", tables[table].agg(
            F.count_if(any_null).alias("violations"))))
    for table, limits in TEXT_LIMITS.items():
        too_long = reduce(lambda a, b: a | b, [
            (F.char_length(F.col(c)) > n) & (F.col(c) != F.lit(EXEMPT_TEXT))
            for c, n in limits.items()])
        checks.append(_rule(table, "max_length", tables[table].agg(
            F.count_if(F.coalesce(too_long, F.lit(False))).alias("violations"))))
    fact = tables["fact_sales"]
    for rule, key, dim in FOREIGN_KEYS:
        orphans = fact.select(key).join(tables[dim].select(key), key, "left_anti")
        checks.append(_rule("fact_sales", rule, orphans.agg(
            F.count(F.lit(1)).alias("violations"))))
    return reduce(DataFrame.unionByName, checks)


def load_summary(wh: Warehouse) -> DataFrame:
    """Row counts of the six star tables, total revenue and mean line revenue,
    as one row.

    Each table contributes one labelled aggregate row; the six rows are
    stacked and folded into a single row, so no join is needed.
    """
    labels = [("customers", "dim_customer"), ("products", "dim_product"),
              ("dates", "dim_date"), ("stores", "dim_store"), ("suppliers", "dim_supplier")]
    parts = [wh.table(name).agg(F.lit(label).alias("label"),
                                F.count(F.lit(1)).alias("n"),
                                F.lit(None).cast("decimal(22,2)").alias("revenue"))
             for label, name in labels]
    parts.append(wh.fact_sales.agg(F.lit("facts").alias("label"),
                                   F.count(F.lit(1)).alias("n"),
                                   F.sum("total_revenue").cast("decimal(22,2)").alias("revenue")))
    stacked = reduce(DataFrame.unionByName, parts)
    pick = lambda label: F.max(F.when(F.col("label") == label, F.col("n")))
    folded = stacked.agg(*[pick(label).cast("bigint").alias(label)
                           for label, _ in labels + [("facts", "fact_sales")]],
                         F.max("revenue").alias("total_revenue"))
    return folded.withColumn("avg_line_revenue", ratio("total_revenue", "facts"))


def price_audit(wh: Warehouse) -> DataFrame:
    """Per stored product: its key, the price stored in the dimension (the
    first-loaded price) and the revenue and number of its facts, which carry
    the price of the load that wrote them."""
    facts = wh.fact_sales.groupBy("product_sk").agg(
        F.sum("total_revenue").cast("decimal(22,2)").alias("fact_revenue"),
        F.count(F.lit(1)).alias("facts"))
    return (wh.dim_product.select("product_id", "product_sk", F.col("price").alias("dim_price"))
            .join(facts, "product_sk", "left")
            .select("product_id", "product_sk", "dim_price",
                    F.coalesce("fact_revenue", F.lit(0).cast("decimal(22,2)")).alias("fact_revenue"),
                    F.coalesce("facts", F.lit(0).cast("bigint")).alias("facts")))


def stored_sales(wh: Warehouse) -> DataFrame:
    """Fact rows with the customer, product, supplier and date they point at,
    to look a load over."""
    return (wh.fact_sales
            .join(wh.dim_customer.select("customer_sk", "customer_id", "gender"), "customer_sk")
            .join(wh.dim_product.select("product_sk", "product_id", "product_category"), "product_sk")
            .join(wh.dim_date.select("date_sk", F.col("date").alias("sale_date")), "date_sk")
            .join(wh.dim_supplier.select("supplier_sk", "supplier_name"), "supplier_sk")
            .select("order_id", "customer_sk", "customer_id", "gender", "product_sk", "product_id",
                    "product_category", "supplier_name", "sale_date", "quantity", "total_revenue"))


def facts_at_natural_keys(wh: Warehouse) -> DataFrame:
    """Fact rows with their surrogate keys swapped back for natural keys, for
    comparing warehouses whose keys were issued in different batches."""
    return (wh.fact_sales
            .join(wh.dim_customer.select("customer_sk", "customer_id"), "customer_sk")
            .join(wh.dim_product.select("product_sk", "product_id"), "product_sk")
            .join(wh.dim_date.select("date_sk", F.col("date").alias("sale_date")), "date_sk")
            .join(wh.dim_store.select("store_sk", "store_id"), "store_sk")
            .join(wh.dim_supplier.select("supplier_sk", "supplier_id"), "supplier_sk")
            .select("order_id", "customer_id", "product_id", "sale_date", "store_id",
                    "supplier_id", "quantity", "total_revenue"))
