"""Laws of the stored warehouse: replays change nothing, daily loads equal a
full load (keys included), stored keys and prices never change, and the
layout rewrite keeps every row."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailstar.operators import quality
from retailstar.operators.enrich import current_masters
from retailstar.plans import loads
from retailstar.sources.warehouse import STAR_TABLES, open_warehouse, read_stored

from .fixture import PRODUCTS, frames, line


def snapshot(spark, root):
    wh = open_warehouse(spark, root)
    out = {}
    for name in STAR_TABLES:
        df = wh.table(name)
        cols = sorted(c for c in df.columns if c != "first_seen")
        out[name] = sorted(map(tuple, df.select(*cols).collect()), key=repr)
    return out


def test_full_load_and_replay(spark, scratch):
    src = frames(spark)
    loads.warehouse_load(spark, scratch, src)
    before = snapshot(spark, scratch)
    loads.warehouse_load(spark, scratch, src)
    assert snapshot(spark, scratch) == before
    wh = open_warehouse(spark, scratch)
    checks = {(r.table_name, r.rule): r.violations for r in quality.check_constraints(wh).collect()}
    assert len(checks) == 27 and set(checks.values()) == {0}
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    assert quarantined + wh.fact_sales.count() == 10


def test_daily_loads_equal_one_full_load(spark, scratch, tmp_path):
    src = frames(spark)
    cust, prod = current_masters(src["customer_master"], src["product_master"])
    lines = src["transaction_lines"]
    days = sorted({r[0] for r in lines.select(F.to_date("ingested_at")).collect()})
    daily = scratch
    for day in days:
        loads.load_lines(spark, daily, lines.where(F.to_date("ingested_at") == F.lit(day)),
                         cust, prod, masters_are_current=True)
    backfill = str(tmp_path / "backfill")
    loads.load_lines(spark, backfill, lines, cust, prod, masters_are_current=True)
    assert snapshot(spark, daily) == snapshot(spark, backfill)
    # the same keys as a single full load
    full = str(tmp_path / "full")
    loads.warehouse_load(spark, full, src)
    daily_wh, full_wh = open_warehouse(spark, daily), open_warehouse(spark, full)
    for name in STAR_TABLES:
        cols = [c for c in daily_wh.table(name).columns if c not in ("first_seen", "load_id")]
        assert (sorted(map(tuple, daily_wh.table(name).select(*cols).collect()), key=repr)
                == sorted(map(tuple, full_wh.table(name).select(*cols).collect()), key=repr))
    report = loads.load_report(spark, daily).collect()
    assert sum(r.lines for r in report) == 10 and sum(r.facts_loaded for r in report) == 8
    assert sum(r.new_customers for r in report) == 3 and sum(r.new_products for r in report) == 3
    # replaying one day changes nothing
    before = snapshot(spark, daily)
    loads.load_lines(spark, daily, lines.where(F.to_date("ingested_at") == F.lit(days[2])),
                     cust, prod, masters_are_current=True)
    assert snapshot(spark, daily) == before


def test_second_load_keeps_first_price_and_keys(spark, scratch):
    loads.warehouse_load(spark, scratch, frames(spark), load_id="one")
    first = {r.product_id: (r.product_sk, r.price)
             for r in open_warehouse(spark, scratch).dim_product.collect()}
    repriced = [(10 + i, *p[1:3], p[3] * 2, *p[4:]) for i, p in enumerate(PRODUCTS)]
    repriced.append((20, "P0", "Toys", Decimal("1.00"), 3, 30, "East", "Core"))
    later = [line(200, 1, "P1", 1, "2019-05-01", 1), line(201, 2, "P0", 3, "2019-05-01", 2)]
    later = [(o, c, p, q, d, t + dt.timedelta(days=3000), f) for (o, c, p, q, d, t, f) in later]
    loads.warehouse_load(spark, scratch, frames(spark, lines=later, products=repriced),
                         load_id="two")
    wh = open_warehouse(spark, scratch)
    now = {r.product_id: (r.product_sk, r.price) for r in wh.dim_product.collect()}
    assert all(now[k] == v for k, v in first.items())
    assert now["P0"][0] == 4   # a smaller id still numbers after every stored product
    new_fact = (wh.fact_sales.where("load_id = 'two'")
                .join(wh.dim_product, "product_sk").where("product_id = 'P1'").first())
    assert new_fact.total_revenue == Decimal("20.00")
    assert sorted(r.sales_sk for r in wh.fact_sales.collect()) == list(range(1, 11))


def test_layout_keeps_rows(spark, scratch, tmp_path):
    loads.warehouse_load(spark, scratch, frames(spark))
    before = loads.yearly_totals(open_warehouse(spark, scratch).fact_sales).collect()
    after = loads.layout_facts(spark, scratch, str(tmp_path / "clustered")).collect()
    assert before == after
    assert [(r.year, r.facts) for r in after] == [(2016, 1), (2017, 7)]


def test_layout_gathers_daily_loads(spark, scratch, tmp_path):
    f = frames(spark)
    day = F.date_add(F.lit("2020-01-01"), F.col("order_id").cast("int") % 40).cast("timestamp")
    lines = f["transaction_lines"].withColumn("order_id", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(40).cast("long"))))
    loads.load_lines(spark, scratch, lines.withColumn("ingested_at", day), f["customer_master"], f["product_master"])
    loads.layout_facts(spark, scratch, str(tmp_path / "clustered"))
    before, after = (read_stored(spark, root, "fact_sales") for root in (scratch, str(tmp_path / "clustered")))
    same = after.select(before.columns)
    assert before.exceptAll(same).count() == same.exceptAll(before).count() == 0
    assert len(before.inputFiles()) >= 40
    files = (after.groupBy("year", F.input_file_name()).agg(F.min("date_sk").alias("low"), F.max("date_sk").alias("high"))
             .orderBy("year", "low", "high").collect())
    assert len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions")) + 1  # two years
    assert all(a.year < b.year or a.high <= b.low for a, b in zip(files, files[1:]))


def test_report_batch_writes_every_report(spark, scratch, tmp_path):
    wh = loads.warehouse_load(spark, scratch, frames(spark))
    counts = {r.report_name: r.row_count
              for r in loads.report_batch(spark, wh, str(tmp_path / "out")).collect()}
    assert len(counts) == 22 and counts["revenue_rollup"] == 14
    assert counts["product_affinity"] == 2 and counts["revenue_spikes"] == 0


def test_empty_schema_then_load(spark, scratch):
    wh = loads.create_star_schema(spark, scratch)
    assert {name: wh.table(name).count() for name in STAR_TABLES} == dict.fromkeys(STAR_TABLES, 0)
    loads.warehouse_load(spark, scratch, frames(spark))
    assert open_warehouse(spark, scratch).fact_sales.count() == 8
    assert spark.table("store_quarterly_sales").count() > 0


def test_catalog_database_and_views(spark, scratch):
    from retailstar.sources.warehouse import create_warehouse

    wh = loads.warehouse_load(spark, scratch, frames(spark))
    create_warehouse(spark, "retail_test")
    assert spark.catalog.currentDatabase() == "retail_test"
    wh.register_views(prefix="t_")
    assert spark.table("t_fact_sales").count() == 8
    spark.catalog.setCurrentDatabase("default")


def test_command_line(spark, tmp_path):
    from retailstar.__main__ import main, parse_args
    from .fixture import write_sources

    raw = write_sources(spark, str(tmp_path / "raw"))
    wh_root = str(tmp_path / "wh")
    assert parse_args(["daily", "--input", raw, "--warehouse", wh_root]).command == "daily"
    main(["daily", "--input", raw, "--warehouse", wh_root])
    main(["check", "--warehouse", wh_root])
    assert open_warehouse(spark, wh_root).fact_sales.count() == 8


def test_stored_store_name_never_changes(spark, scratch):
    loads.warehouse_load(spark, scratch, frames(spark), load_id="one")
    renamed = [(10 + i, p[1], p[2], p[3], p[4], p[5], p[6].upper(), p[7] + " ")
               for i, p in enumerate(PRODUCTS)]
    later = [line(300, 1, "P1", 2, "2019-05-02", 1)]
    later = [(o, c, p, q, d, t + dt.timedelta(days=3000), f) for (o, c, p, q, d, t, f) in later]
    loads.warehouse_load(spark, scratch, frames(spark, lines=later, products=renamed),
                         load_id="two")
    wh = open_warehouse(spark, scratch)
    assert {r.store_id: r.store_name for r in wh.dim_store.collect()} == {1: "North", 2: "South"}
    assert {r.supplier_id: r.supplier_name for r in wh.dim_supplier.collect()} == {
        10: "Acme", 20: "Bolt"}


def test_constraint_check_finds_each_fault(spark, scratch):
    from retailstar.sources.warehouse import Warehouse

    wh = loads.warehouse_load(spark, scratch, frames(spark))
    customers = wh.dim_customer
    # Made-up faults for the test: an over-long age band, a repeated customer
    # id and a fact pointing at a product that does not exist.
    long_age = customers.withColumn(
        "age", F.when(F.col("customer_id") == 1, F.lit("18-25 years")).otherwise(F.col("age")))
    repeated = long_age.unionByName(long_age.where("customer_id = 3")
                                    .withColumn("customer_sk", F.lit(99).cast("bigint")))
    facts = wh.fact_sales.withColumn(
        "product_sk", F.when(F.col("sales_sk") == 1, F.lit(77).cast("bigint"))
        .otherwise(F.col("product_sk")))
    broken = Warehouse(**{**wh.tables(), "dim_customer": repeated, "fact_sales": facts})
    found = {(r.table_name, r.rule): r.violations
             for r in quality.check_constraints(broken).collect() if r.violations}
    assert found == {("dim_customer", "max_length"): 1,
                     ("dim_customer", "unique_natural_key"): 2,
                     ("fact_sales", "fk_product"): 1}
