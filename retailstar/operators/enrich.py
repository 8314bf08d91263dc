"""The enrichment join: transaction lines matched to their current customer
and product master rows.

A line becomes a sale when its quantity is present, its sale date is a real
ISO date, and both ids equal master keys exactly (case and spaces count; a
null id never matches).  The join is an ordinary many-to-one equi-join: Spark
broadcasts a master only when its measured size is under the broadcast
threshold, otherwise it shuffles both sides and adaptive execution splits the
partition of a hot product. For sales, products are joined first: what follows
may need rows together by the last key, which rules out splitting there, and
one product can hold a tenth of all lines, one customer never does.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import line_revenue, percent
from ..session import stage
from ..sources import schemas
from .conform import conform_lines
from .masters import latest_by_key, latest_customers, latest_products, with_default_columns

ENRICHED_COLUMNS = (["order_id", "customer_id", "product_id", "quantity", "sale_date"]
                    + schemas.CUSTOMER_ATTRIBUTES
                    + schemas.PRODUCT_ATTRIBUTES
                    + ["total_revenue"])

REJECT_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "sale_date",
                  "ingested_at", "reason"]


def current_masters(customers: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reduce both master tables to their current rows.

    They are dealt out anew, because a join can only split a hot key's
    partition when neither side comes straight from an aggregation by that key.
    """
    return latest_customers(customers).hint("rebalance"), latest_products(products).hint("rebalance")


def join_sales(valid_lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Inner-join conformed, valid lines to current masters and add revenue.

    The result keeps ``ingested_at`` (first-arrival order of the dimensions
    and the fact) next to the eighteen enriched columns.
    """
    cust = customers.select("customer_id", *schemas.CUSTOMER_ATTRIBUTES)
    prod = products.select("product_id", *schemas.PRODUCT_ATTRIBUTES)
    return (valid_lines
            .join(prod, "product_id", "inner")
            .join(cust, "customer_id", "inner")
            .withColumn("total_revenue", line_revenue("quantity", "price"))
            .where(F.col("total_revenue").isNotNull() | F.col("price").isNull())
            .select(*ENRICHED_COLUMNS, "ingested_at"))


def sales(lines: DataFrame, customers: DataFrame, products: DataFrame,
          masters_are_current: bool = False) -> DataFrame:
    """Sales (enriched lines with ``ingested_at``) from raw inputs.

    ``customers`` and ``products`` are raw master tables unless
    ``masters_are_current`` says they already hold one row per key.
    """
    if not masters_are_current:
        customers, products = current_masters(customers, products)
    valid = conform_lines(lines).where(F.col("status") == "ok")
    return join_sales(valid, customers, products)


def enrich(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The eighteen-column enriched sale, one row per sale, repeats kept."""
    return sales(lines, customers, products).select(*ENRICHED_COLUMNS)


def _reason(known_customer: Column, known_product: Column) -> Column:
    """Why a conformed line is no sale, as far as its ids tell."""
    return (F.when(F.col("sale_date").isNull(), F.lit("malformed_date"))
            .when(F.col("quantity").isNull(), F.lit("missing_quantity"))
            .when(~known_customer & ~known_product, F.lit("unknown_both"))
            .when(~known_customer, F.lit("unknown_customer"))
            .when(~known_product, F.lit("unknown_product")))


def _too_large(quantity: str) -> Column:
    return F.col(quantity).isNotNull() & F.col("price").isNotNull() & line_revenue(quantity, "price").isNull()


def classify_lines(lines: DataFrame, customers: DataFrame, products: DataFrame,
                   date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Every line with its parsed date and a rejection ``reason`` (null for a
    sale).  The first reason that applies wins: malformed_date,
    missing_quantity, unknown_both, unknown_customer, unknown_product,
    oversized_revenue (only told where ``products`` has prices).

    ``customers`` and ``products`` hold one row per key (key-only frames are
    enough for accounting; frames with attributes also attach them).  Both
    joins are left joins, so every line stays exactly once and a line missing
    both keys is counted once.
    """
    cust = customers.withColumn("_known_customer", F.lit(True))
    prod = products.withColumn("_known_product", F.lit(True))
    conformed = conform_lines(lines, date_format)
    known_c = F.coalesce(F.col("_known_customer"), F.lit(False))
    known_p = F.coalesce(F.col("_known_product"), F.lit(False))
    reason = _reason(known_c, known_p)
    if "price" in products.columns:
        reason = reason.when(_too_large("quantity"), F.lit("oversized_revenue"))
    # Products last: their attributes then move once less.
    return (conformed.join(cust, "customer_id", "left")
            .join(prod, "product_id", "left")
            .withColumn("reason", reason)
            .drop("_known_customer", "_known_product"))


def classify_stored_lines(lines: DataFrame, customers: DataFrame, products: DataFrame,
                          date_format: str = "yyyy-MM-dd") -> DataFrame:
    """The dates and reasons of ``classify_lines``, without master attributes,
    for lines that can be read more than once.

    Lines are matched to the ids that the masters lack, and to products so dear
    that a line's revenue may not fit. Those are few as a rule, so that Spark
    can broadcast them and no line is shuffled.
    """
    strangers = stage(lines.select("customer_id").distinct()
                      .join(customers.select("customer_id"), "customer_id", "left_anti"), "unknown-customers")
    ordered = lines.groupBy("product_id").agg(F.min("quantity").alias("least"), F.max("quantity").alias("most"))
    offered = products.select("product_id", "price", F.lit(True).alias("_known_product"))
    doubtful = (ordered.join(offered, "product_id", "left")
                .where(F.col("_known_product").isNull() | _too_large("least") | _too_large("most")))
    doubtful = stage(doubtful.select("product_id", "price", F.col("_known_product").isNull().alias("_unknown_product")),
                     "doubtful-products")
    known_c = F.col("customer_id").isNotNull() & F.col("_unknown_customer").isNull()
    known_p = F.col("product_id").isNotNull() & ~F.coalesce("_unknown_product", F.lit(False))
    return (conform_lines(lines, date_format)
            .join(strangers.select("customer_id", F.lit(True).alias("_unknown_customer")), "customer_id", "left")
            .join(doubtful, "product_id", "left")
            .withColumn("reason", _reason(known_c, known_p).when(_too_large("quantity"), F.lit("oversized_revenue")))
            .drop("_unknown_customer", "_unknown_product", "price"))


def unmatched(lines: DataFrame, customers: DataFrame, products: DataFrame,
              masters_are_current: bool = False) -> DataFrame:
    """Every line that does not become a sale, with its reason and the date
    as given, so it can be corrected and loaded again."""
    if not masters_are_current:
        customers, products = current_masters(customers, products)
    return (classify_lines(lines, customers.select("customer_id"),
                           products.select("product_id", "price"))
            .where(F.col("reason").isNotNull())
            .select("order_id", "customer_id", "product_id", "quantity",
                    F.col("sale_date_text").alias("sale_date"), "ingested_at", "reason"))


def rejects_by_day(rejects: DataFrame) -> DataFrame:
    """Rejected lines per arrival day and reason, to show which deliveries or
    master gaps cause drops."""
    return (rejects.groupBy(F.to_date("ingested_at").alias("arrival_day"), "reason")
            .agg(F.count(F.lit(1)).alias("lines")))


def match_counts(classified: DataFrame) -> DataFrame:
    """One row: processed, joined and dropped lines of a classified frame."""
    return classified.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("reason").isNull()).alias("joined"),
    ).withColumn("dropped", F.col("processed") - F.col("joined"))


def with_match_percentages(counts: DataFrame) -> DataFrame:
    """Add joined_pct and dropped_pct (null when nothing was processed)."""
    return counts.withColumns({
        "joined_pct": percent("joined", "processed"),
        "dropped_pct": percent("dropped", "processed"),
    })


def join_metrics(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Accounts of the enrichment join, timed.

    The counts are computed in one distributed aggregation; its wall time is
    measured and the result returned as a one-row frame with processed,
    joined, dropped, their percentages, elapsed seconds and rows per second.
    """
    spark = lines.sparkSession
    cust, prod = current_masters(customers, products)
    classified = classify_lines(lines, cust.select("customer_id"), prod.select("product_id", "price"))
    counts = with_match_percentages(match_counts(classified))
    started = time.perf_counter()
    row = counts.first()
    elapsed = time.perf_counter() - started
    values = row.asDict()
    values["elapsed_seconds"] = float(elapsed)
    values["rows_per_second"] = (float(values["processed"]) / elapsed) if elapsed > 0 else None
    schema = ("processed bigint, joined bigint, dropped bigint, joined_pct double, "
              "dropped_pct double, elapsed_seconds double, rows_per_second double")
    order = ["processed", "joined", "dropped", "joined_pct", "dropped_pct",
             "elapsed_seconds", "rows_per_second"]
    return spark.createDataFrame([tuple(values[c] for c in order)], schema)


def preview(enriched_with_arrival: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` sales by arrival, ten columns, as a sight check.

    Planned as a top-k (TakeOrderedAndProject), so only n rows per task move.
    """
    return (enriched_with_arrival
            .orderBy("ingested_at", "order_id", "product_id", "quantity")
            .limit(n)
            .select("order_id", "customer_id", "product_id", "gender", "age",
                    "product_category", "price", "quantity", "total_revenue", "store_name"))


def enrich_with_defaults(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Enrichment for master files that may lack attribute columns: each absent
    column takes its fixed default before the join."""
    cust = with_default_columns(latest_by_key(customers, "customer_id"))
    prod = with_default_columns(latest_by_key(products, "product_id"))
    return sales(lines, cust, prod, masters_are_current=True)
