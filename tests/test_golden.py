"""Known answers on the ten-line golden data set."""

from decimal import Decimal

import pytest

from retailstar.operators import conform, enrich, masters

from .fixture import frames


@pytest.fixture(scope="module")
def src(spark):
    return frames(spark)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_latest_version_wins(src):
    current = masters.latest_customers(src["customer_master"]).where("customer_id = 2").first()
    assert (current.city_category, current.stay_in_current_city_years,
            current.marital_status) == ("C", "3", 1)


def test_match_accounting(src):
    classified = enrich.classify_lines(src["transaction_lines"],
                                       src["customer_master"].select("customer_id").distinct(),
                                       src["product_master"].select("product_id").distinct())
    counts = enrich.match_counts(classified).first()
    assert (counts.processed, counts.joined, counts.dropped) == (10, 8, 2)
    rejected = enrich.unmatched(src["transaction_lines"], src["customer_master"],
                                src["product_master"])
    assert sorted(rows(rejected, "order_id", "reason")) == [(106, "unknown_customer"),
                                                             (107, "unknown_product")]


def test_conform_statuses(spark):
    from .fixture import line
    lines = spark.createDataFrame([
        line(1, 1, "P1", 1, "2017-02-30"),   # impossible date
        line(2, 1, "P1", 1, "2016-6-7"),     # not zero-padded
        line(3, 1, "P1", 1, "2016-12-31 "),  # trailing space
        line(4, 1, "P1", None, "2016-12-31"),
        line(5, 1, "P1", 0, "2016-12-31"),
        line(6, 1, "P1", -2, None),
    ], "order_id bigint, customer_id bigint, product_id string, quantity int, sale_date string,"
       " ingested_at timestamp_ntz, source_file string")
    got = rows(conform.conform_transactions(lines).orderBy("order_id"), "order_id", "status")
    assert got == [(1, "malformed_date"), (2, "malformed_date"), (3, "malformed_date"),
                   (4, "missing_quantity"), (5, "ok"), (6, "malformed_date")]
