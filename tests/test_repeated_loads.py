"""Stored facts survive further deliveries, corrected masters and reloads."""

from pyspark.sql import functions as F

from retailstar.operators import enrich, quality
from retailstar.plans import loads
from retailstar.sources.warehouse import open_warehouse

from .fixture import CUSTOMERS, frames, line

# Made-up buyer that the first customer file lacks.
NEWCOMER = (9, 9, "F", "26-35", 3, "B", "1", 0)


def load(spark, root, src, **kwargs):
    return loads.load_lines(spark, root, src["transaction_lines"], src["customer_master"],
                            src["product_master"], **kwargs)


def facts(spark, root):
    checks = quality.check_constraints(open_warehouse(spark, root))
    assert {r.violations for r in checks.collect()} == {0}
    stored = open_warehouse(spark, root).fact_sales.select("sales_sk", "order_id").collect()
    assert len({r.sales_sk for r in stored}) == len(stored)
    return sorted(r.order_id for r in stored)


def test_second_delivery_of_a_day_adds_to_the_first(spark, scratch):
    load(spark, scratch, frames(spark, lines=[line(1, 1, "P1", 1, "2019-05-01")]))
    load(spark, scratch, frames(spark, lines=[line(2, 2, "P2", 1, "2019-05-01", 5)]))
    assert facts(spark, scratch) == [1, 2]
    assert [r.load_id for r in loads.load_report(spark, scratch).collect()] == ["2020-01-01", "2020-01-01.2"]


def test_repeat_with_corrected_masters_replaces_everything(spark, scratch):
    lines = [line(1, 1, "P1", 1, "2019-05-01"), line(2, 9, "P1", 1, "2018-05-01", 1)]
    load(spark, scratch, frames(spark, lines=lines))
    load(spark, scratch, frames(spark, lines=[line(3, 1, "P1", 1, "2019-05-02", 3000)]))
    load(spark, scratch, frames(spark, lines=lines, customers=[*CUSTOMERS, NEWCOMER]))
    assert facts(spark, scratch) == [1, 2, 3]
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 0
    assert loads.load_report(spark, scratch, ["2020-01-01"]).first().facts_loaded == 2
    load(spark, scratch, frames(spark, lines=lines))  # the customer is gone again, and 2018 has no sale
    assert facts(spark, scratch) == [1, 3]


def test_rejects_load_once_their_customer_is_known(spark, scratch):
    src = frames(spark, lines=[line(1, 1, "P1", 1, "2019-05-01"), line(2, 9, "P1", 2, "2019-05-01", 1),
                               line(3, 1, "P1", 1, "n/a", 2)])
    load(spark, scratch, src)
    newer = frames(spark, customers=[*CUSTOMERS, NEWCOMER])["customer_master"]
    for expected in ([(2, None), (3, "malformed_date")], [(3, "malformed_date")]):
        tried = loads.reload_rejects(spark, scratch, newer, src["product_master"])
        assert sorted((r.order_id, r.reason) for r in tried.collect()) == expected
        assert facts(spark, scratch) == [1, 2]
    load(spark, scratch, {**src, "customer_master": newer})  # the whole day again: nothing counts twice
    assert facts(spark, scratch) == [1, 2]


def test_rerun_after_a_crash_reports_new_members(spark, scratch):
    src = frames(spark)
    load(spark, scratch, src, load_id="one")
    # As if the run had stopped before its log row.
    missing = spark.createDataFrame([], loads.STORED["load_log"])
    missing.write.mode("overwrite").parquet(f"{scratch}/load_log")
    assert load(spark, scratch, src, load_id="one").first().new_customers == 3
    assert len(facts(spark, scratch)) == 8


def test_quarantined_lines_alone_can_be_loaded(spark, scratch):
    src = frames(spark, lines=[line(1, 9, "P1", 1, "2019-05-01"), line(2, 1, "P1", 1, "n/a")])
    rejects = enrich.unmatched(src["transaction_lines"], src["customer_master"], src["product_master"])
    assert loads.quarantine(spark, scratch, rejects).count() == 2
    newer = frames(spark, customers=[*CUSTOMERS, NEWCOMER])
    tried = loads.reload_rejects(spark, scratch, newer["customer_master"], newer["product_master"])
    assert {r.order_id: r.reason for r in tried.collect()} == {1: None, 2: "malformed_date"}
    assert facts(spark, scratch) == [1]


def test_rejects_of_one_load_are_computed_once(spark, scratch):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(order_id):
        computed.add(1)
        return order_id

    rejects = enrich.unmatched(*(frames(spark)[t] for t in ("transaction_lines", "customer_master", "product_master")))
    stored = loads.quarantine(spark, scratch, rejects.withColumn("order_id", counted("order_id")), "one")
    assert stored.count() == computed.value == 2
    assert loads.quarantine(spark, scratch, rejects.limit(1), "one").count() == 1


def test_lines_without_an_arrival_time(spark, scratch):
    """They are loaded, but belong to no day of the log."""
    src = frames(spark, lines=[line(1, 1, "P1", 1, "2019-05-01"), line(2, 1, "P1", 1, "n/a"), line(3, 2, "P2", 1, "2018-05-01")])
    undated = F.when(F.col("order_id") != 3, F.col("ingested_at"))
    src["transaction_lines"] = src["transaction_lines"].withColumn("ingested_at", undated)
    report = load(spark, scratch, src).collect()
    assert [(r.load_id, r.lines, r.facts_loaded) for r in report] == [("2020-01-01", 2, 1)]
    assert facts(spark, scratch) == [1, 3]
    assert {r.year for r in open_warehouse(spark, scratch).dim_date.collect()} == {2018, 2019}
