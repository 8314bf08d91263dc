"""The streaming jobs equal their batch counterparts for any split into
micro-batches, including across a stop and restart from the checkpoint."""

import os

from pyspark.sql import functions as F

from retailstar.operators import enrich, quality
from retailstar.plans import loads
from retailstar.sources.warehouse import open_warehouse
from retailstar.streaming import transactions as tx

from .fixture import frames


def _land(spark, src, folder, days):
    """Deliver the fixture lines of the given arrival days as one new file each."""
    lines = src["transaction_lines"]
    for day in days:
        part = lines.where(F.to_date("ingested_at") == F.lit(day))
        part.coalesce(1).write.mode("append").parquet(folder)


def _two_phase(spark, src, tmp_path, start):
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    days = sorted({r[0] for r in src["transaction_lines"].select(F.to_date("ingested_at")).collect()})
    os.makedirs(landing, exist_ok=True)
    for chunk in (days[:3], days[3:]):
        _land(spark, src, landing, chunk)
        stream = tx.read_transaction_stream(spark, landing, max_files_per_trigger=1)
        tx.run_until_drained(start(stream, checkpoint))


def _multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_sales_equal_batch(spark, tmp_path):
    src = frames(spark)
    out = str(tmp_path / "sales")
    _two_phase(spark, src, tmp_path, lambda s, ck: tx.start_enrich(
        s, src["customer_master"], src["product_master"], out, ck))
    batch = enrich.enrich(src["transaction_lines"], src["customer_master"], src["product_master"])
    assert (_multiset(spark.read.parquet(out).select(*tx.STREAM_SALE_COLUMNS))
            == _multiset(batch.select(*tx.STREAM_SALE_COLUMNS)))


def test_stream_rejects_and_metrics(spark, tmp_path):
    src = frames(spark)
    quarantine, metrics = str(tmp_path / "q"), str(tmp_path / "m")
    _two_phase(spark, src, tmp_path / "a", lambda s, ck: tx.start_rejects(
        s, src["customer_master"], src["product_master"], quarantine, ck))
    batch = enrich.unmatched(src["transaction_lines"], src["customer_master"],
                             src["product_master"])
    assert _multiset(spark.read.parquet(quarantine).select(*tx.REJECT_COLUMNS)) == _multiset(batch)
    _two_phase(spark, src, tmp_path / "b", lambda s, ck: tx.start_metrics(
        s, src["customer_master"], src["product_master"], metrics, ck))
    totals = tx.metrics_totals(spark, metrics).first()
    assert (totals.processed, totals.joined, totals.dropped) == (10, 8, 2)
    assert spark.read.parquet(metrics).count() >= 2


def test_stream_load_equals_batch_load(spark, tmp_path):
    src = frames(spark)
    root = str(tmp_path / "wh")
    _two_phase(spark, src, tmp_path, lambda s, ck: tx.start_load(
        s, src["customer_master"], src["product_master"], root, ck))
    streamed = quality.facts_at_natural_keys(open_warehouse(spark, root))
    batch_root = str(tmp_path / "batch")
    loads.warehouse_load(spark, batch_root, src)
    batch = quality.facts_at_natural_keys(open_warehouse(spark, batch_root))
    assert _multiset(streamed) == _multiset(batch)
    keys = open_warehouse(spark, root).dim_customer.select("customer_sk").collect()
    assert sorted(r[0] for r in keys) == [1, 2, 3]


def test_csv_stream_binds_columns_by_header(spark, tmp_path):
    src = frames(spark)
    landing = str(tmp_path / "csv")
    # Export-style header names in a different order from the schema.
    exported = src["transaction_lines"].select(
        F.col("quantity"), F.col("product_id").alias("Product_ID"),
        F.col("customer_id").alias("Customer_ID"), F.col("order_id").alias("orderID"),
        F.col("sale_date").alias("date"), "ingested_at", "source_file")
    exported.coalesce(1).write.option("header", True).csv(landing)
    out = str(tmp_path / "out")
    stream = tx.read_transaction_stream(spark, landing, file_format="csv")
    tx.run_until_drained(tx.start_enrich(stream, src["customer_master"], src["product_master"],
                                         out, str(tmp_path / "ck")))
    batch = enrich.enrich(src["transaction_lines"], src["customer_master"], src["product_master"])
    assert (_multiset(spark.read.parquet(out).select(*tx.STREAM_SALE_COLUMNS))
            == _multiset(batch.select(*tx.STREAM_SALE_COLUMNS)))
