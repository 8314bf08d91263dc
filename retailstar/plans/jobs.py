"""Runnable jobs: each takes a Spark session and the folder holding the raw
inputs (``customer_master.parquet``, ``product_master.parquet``,
``transaction_lines.parquet``) and returns its result as a DataFrame.

Report jobs derive the star schema from the raw inputs in memory.  Jobs that
are about storage (dimensions, facts, quarantine, loads, checks, layout, report
batch) write their tables to a new folder below the cluster's checkpoint folder and read their result back
from it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import conform, enrich, masters, quality
from ..operators.dimensions import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, DIM_STORE, DIM_SUPPLIER
from ..operators.facts import FACT_COLUMNS
from ..session import scratch_path, stage
from ..sources.tables import read_sources
from ..sources.warehouse import Warehouse
from ..functions.measures import ratio
from ..operators.similar_ids import repair_product_ids as similar_product_ids
from . import corrections, history, insights, loads, patterns, period_counts, reports, store_view
from .star import derive_warehouse, sales_from_sources


def _sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_sources(spark, folder)


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales_from_sources(_sources(spark, folder))


def _derived(spark: SparkSession, folder: str) -> Warehouse:
    return derive_warehouse(_sales(spark, folder))


def _loaded(spark: SparkSession, folder: str) -> Warehouse:
    """A full load of the raw inputs into a new warehouse folder."""
    return loads.warehouse_load(spark, scratch_path(spark, "warehouse"), _sources(spark, folder))


# --- inputs and enrichment ---------------------------------------------------

def conform_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with its status; the invalid ones go to a quarantine table."""
    lines = _sources(spark, folder)["transaction_lines"]
    loads.quarantine(spark, scratch_path(spark, "warehouse"), conform.split_conformed(lines)[1])
    return conform.conform_transactions(lines)


def latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    return masters.latest_customers(_sources(spark, folder)["customer_master"])


def latest_products(spark: SparkSession, folder: str) -> DataFrame:
    return masters.latest_products(_sources(spark, folder)["product_master"])


def enrich_sales(spark: SparkSession, folder: str) -> DataFrame:
    s = _sources(spark, folder)
    return enrich.enrich(s["transaction_lines"], s["customer_master"], s["product_master"])


def unmatched_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that are no sales, from the quarantine table they are written to."""
    s = _sources(spark, folder)
    rejects = enrich.unmatched(s["transaction_lines"], s["customer_master"], s["product_master"])
    return loads.quarantine(spark, scratch_path(spark, "warehouse"), rejects)


def join_metrics(spark: SparkSession, folder: str) -> DataFrame:
    s = _sources(spark, folder)
    return enrich.join_metrics(s["transaction_lines"], s["customer_master"],
                               s["product_master"])


def quarantine_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    s = _sources(spark, folder)
    return enrich.rejects_by_day(enrich.unmatched(s["transaction_lines"], s["customer_master"],
                                                  s["product_master"]))


def preview_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.preview(_sales(spark, folder))


# --- star schema -------------------------------------------------------------

def _dimension(spark: SparkSession, folder: str, dim) -> DataFrame:
    return loads.load_dimension(spark, scratch_path(spark, "warehouse"), _sales(spark, folder), dim)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, DIM_CUSTOMER)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, DIM_PRODUCT)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, DIM_DATE)


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, DIM_STORE)


def dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, DIM_SUPPLIER)


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _loaded(spark, folder).fact_sales.select(*FACT_COLUMNS)


# --- reports -----------------------------------------------------------------

def top_products_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_by_day_type(_derived(spark, folder))


def sales_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_demographics(_derived(spark, folder))


def category_sales_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_sales_by_occupation(_derived(spark, folder))


def quarterly_sales_by_gender_age(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quarterly_sales_by_gender_age(_derived(spark, folder))


def top_occupations_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_occupations_by_category(_derived(spark, folder))


def monthly_sales_by_city_marital(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sales_by_city_marital(_derived(spark, folder))


def sales_by_stay_gender(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_stay_gender(_derived(spark, folder))


def top_cities_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_cities_by_category(_derived(spark, folder))


def monthly_category_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_category_growth(_derived(spark, folder))


def day_type_sales_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return reports.day_type_sales_by_age(_derived(spark, folder))


def top_products_with_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_with_quantity(_derived(spark, folder))


def quarterly_store_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quarterly_store_growth(_derived(spark, folder))


def supplier_sales_by_store_product(spark: SparkSession, folder: str) -> DataFrame:
    return reports.supplier_sales_by_store_product(_derived(spark, folder))


def seasonal_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seasonal_product_sales(_derived(spark, folder))


def revenue_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_volatility(_derived(spark, folder))


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_affinity(_derived(spark, folder))


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_rollup(_derived(spark, folder))


def half_year_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.half_year_product_sales(_derived(spark, folder))


def revenue_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_spikes(_derived(spark, folder))


def store_quarterly_rank(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_quarterly_rank(_derived(spark, folder))


def store_quarterly_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_quarterly_report(_derived(spark, folder))


def store_quarterly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.register_store_quarterly_view(_derived(spark, folder))


def monthly_revenue_change(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_change(_derived(spark, folder))


def product_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_pair_counts(_derived(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_cohorts(_derived(spark, folder))


def approx_segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_segment_customers(_derived(spark, folder))


def approx_product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_product_affinity(_derived(spark, folder))


# --- analyses of sales -------------------------------------------------------

def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return insights.customer_rfm(_sales(spark, folder))


def demand_forecast(spark: SparkSession, folder: str, cutoff: date = date(2019, 1, 1)) -> DataFrame:
    return insights.demand_forecast(_sales(spark, folder), cutoff)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return insights.product_recommendations(_sales(spark, folder))


def redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    s = _sources(spark, folder)
    return insights.redelivered_lines(s["transaction_lines"], s["customer_master"], s["product_master"])


def customer_survival(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.customer_survival(_sales(spark, folder))


def product_bundles(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.product_bundles(_sales(spark, folder))


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.purchase_sequences(_sales(spark, folder))


def revenue_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.revenue_level_shifts(_sales(spark, folder))


def repair_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    s = _sources(spark, folder)
    return similar_product_ids(s["transaction_lines"], s["product_master"])


# --- stored summaries --------------------------------------------------------

def customer_counts_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers of every run of whole quarters from 2015 to 2019,
    from stored daily summaries."""
    path = scratch_path(spark, "customer-summaries")
    period_counts.store_summaries(_sales(spark, folder), path)
    return period_counts.customers_in_periods(spark, path, period_counts.quarter_runs(spark, 2015, 2019))


def store_view_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store-by-quarter totals after each monthly load.

    All months but the last are merged in one run (the same totals as one by
    one), then the last, and the last once more, which must change nothing.
    """
    sales = stage(_sales(spark, folder).withColumn("load_month", F.trunc("ingested_at", "month")), "sales")
    path = scratch_path(spark, "store-totals")
    months = sorted(r.load_month for r in sales.select("load_month").distinct().collect())
    for part in (months[:-1], months[-1:], months[-1:]):
        store_view.refresh(spark, path, sales.where(F.col("load_month").isin(part)), part)
    return store_view.stored_totals(spark, path).select(
        "load_month", *store_view.KEYS, "total_revenue", "total_quantity", "total_orders",
        ratio("total_revenue", "total_orders").alias("avg_order_value"))


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every dated product version with the sales made while it applied."""
    s = _sources(spark, folder)
    changes = spark.read.parquet(f"{folder}/product_changes.parquet")
    return history.load_product_history(spark, scratch_path(spark, "warehouse"), changes, s["transaction_lines"], s["customer_master"])


# --- stored warehouse --------------------------------------------------------

def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Full load; returns the load summary of the written warehouse."""
    return quality.load_summary(_loaded(spark, folder))


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.load_summary(_loaded(spark, folder))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_constraints(_loaded(spark, folder))


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Daily loads by arrival day into one warehouse.

    Every arrival day but the last is backfilled in one run (each day its
    own load, the same tables as loading them one by one in day order); the
    last day is then loaded into the existing warehouse, continuing the
    keys, and loaded once more, which must change nothing.  Returns one row
    per arrival day.
    """
    s = _sources(spark, folder)
    root = scratch_path(spark, "warehouse")
    lines = s["transaction_lines"]
    cust, prod = enrich.current_masters(s["customer_master"], s["product_master"])
    day = F.to_date("ingested_at")
    last = lines.agg(F.max(day)).first()[0]
    if last is not None:
        is_last = day == F.lit(last)
        loads.load_lines(spark, root, lines.where(~is_last), cust, prod, masters_are_current=True)
        for _ in range(2):
            loads.load_lines(spark, root, lines.where(is_last), cust, prod,
                             masters_are_current=True)
    report = loads.load_report(spark, root)
    return report.withColumn("load_id", F.to_date("load_id")).orderBy("load_id")


def reload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load once, then try the rejected lines again with the later master
    files; returns each line tried with its reason (null if loaded now)."""
    s = _sources(spark, folder)
    root = scratch_path(spark, "warehouse")
    loads.warehouse_load(spark, root, s)
    newer = []
    for name, key in (("customer_master", "customer_id"), ("product_master", "product_id")):
        update = spark.read.parquet(f"{folder}/{name}_update.parquet").select(s[name].columns)
        newer.append(s[name].join(update.select(key), key, "left_anti").select(s[name].columns).union(update))
    return loads.reload_rejects(spark, root, *newer)


def layout_facts(spark: SparkSession, folder: str) -> DataFrame:
    _loaded_root = scratch_path(spark, "warehouse")
    loads.warehouse_load(spark, _loaded_root, _sources(spark, folder))
    return loads.layout_facts(spark, _loaded_root, scratch_path(spark, "warehouse-clustered"),
                              table_name="fact_sales_clustered")


def report_batch(spark: SparkSession, folder: str) -> DataFrame:
    return loads.report_batch(spark, _loaded(spark, folder), scratch_path(spark, "reports"))


def restate_fact_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Move the facts of a full load to the stores that rang them up."""
    root = scratch_path(spark, "warehouse")
    loads.warehouse_load(spark, root, _sources(spark, folder))
    return corrections.restate_fact_stores(spark, root, spark.read.parquet(f"{folder}/receipts.parquet"))


def anonymise_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Forget the long inactive customers of a full load."""
    root = scratch_path(spark, "warehouse")
    loads.warehouse_load(spark, root, _sources(spark, folder))
    return corrections.anonymise_customers(spark, root)
