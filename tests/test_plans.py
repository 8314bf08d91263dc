"""Plan shape: no Python UDF or Cartesian product in any report, filters and
column pruning reach the Parquet scan, and the year filter prunes folders."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from retailstar.operators import enrich, keys
from retailstar.plans import loads, reports
from retailstar.session import stage
from retailstar.sources.schemas import CUSTOMER_ATTRIBUTES

from .fixture import frames


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("wh"))
    return loads.warehouse_load(spark, root, frames(spark))


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(reports.REPORTS))
def test_no_python_or_cartesian(stored, name):
    plan = _plan(reports.REPORTS[name](stored))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_year_filter_prunes_partitions(stored):
    plan = _plan(reports.quarterly_store_growth(stored, year=2017))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year" in plan


def test_fact_scan_reads_only_needed_columns(stored):
    plan = _plan(reports.store_quarterly_sales(stored))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "fact_sales" in line]
    assert scans
    for scan in scans:
        schema = scan.split("ReadSchema: ")[1]
        assert "customer_sk" not in schema and "order_id" not in schema


def test_partition_of_a_hot_product_is_split(spark):
    """Both ways to join the masters: for sales, and for lines with reasons."""
    given = frames(spark)
    lines = spark.range(60_000).select(
        F.col("id").alias("order_id"), (F.col("id") % 3 + 1).alias("customer_id"),
        F.when(F.col("id") % 20 > 0, "P1").otherwise(F.concat(F.lit("P"), F.col("id"))).alias("product_id"),
        F.lit(1).alias("quantity"), F.lit("2017-01-02").alias("sale_date"),
        F.lit("2017-01-02 09:00:00").cast("timestamp_ntz").alias("ingested_at"))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k"}
    before = {key: spark.conf.get(key, None) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        customers, products = enrich.current_masters(given["customer_master"], given["product_master"])
        for joined in (enrich.sales(lines, given["customer_master"], given["product_master"]).groupBy("customer_id", "product_id").count(),
                       loads.classify_with_attributes(lines, customers, products)):
            joined.collect()
            assert "skew=true" in _plan(joined)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_a_load_writes_no_columns_that_it_does_not_need(spark, monkeypatch, scratch):
    """Customer attributes aren't written with each line, nor what only orders the facts."""
    written = {}

    def record(df, name="stage"):
        written.setdefault(name, []).append(set(df.columns))
        return stage(df, name)

    monkeypatch.setattr(loads, "stage", record)
    monkeypatch.setattr(keys, "stage", record)
    wh = loads.warehouse_load(spark, scratch, frames(spark))
    assert not written["classified"][0] & set(CUSTOMER_ATTRIBUTES)
    facts = next(columns for columns in written["keys"] if "total_revenue" in columns)
    assert not facts & {"ingested_at", "customer_id", "product_id", "sale_date"}
    assert wh.dim_customer.where("gender is not null").count() == wh.dim_customer.count() > 0


def test_a_load_does_not_shuffle_lines_to_classify_them(spark):
    """Lines meet only what the masters lack, with the reasons that the masters give."""
    given = frames(spark)
    customers, products = enrich.current_masters(given["customer_master"], given["product_master"])
    lines = given["transaction_lines"]
    dear = lines.limit(1).withColumn("quantity", F.lit(2_000_000_000))  # made up: its revenue doesn't fit
    lines = lines.union(dear)
    found = enrich.classify_stored_lines(lines, customers, products)
    assert "Exchange hashpartitioning" not in _plan(found) and "BroadcastHashJoin" in _plan(found)
    columns = ["order_id", "customer_id", "product_id", "quantity", "sale_date", "ingested_at", "reason"]
    expected = enrich.classify_lines(lines, customers, products).select(columns)
    assert found.select(columns).exceptAll(expected).isEmpty() and found.count() == expected.count()
    assert found.where("reason = 'oversized_revenue'").count() == expected.where("reason = 'oversized_revenue'").count() > 0
