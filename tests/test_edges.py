"""Edge cases: spike boundaries, exact key matching, defaults for absent
columns, key numbering across partitions."""

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailstar.operators import enrich
from retailstar.operators.keys import assign_keys

from .fixture import PRODUCTS, frames, line


def test_exact_text_keys_and_reasons(spark):
    lines = [
        line(1, 1, "p1", 1, "2018-01-01", 1),    # lower case: unknown
        line(2, 1, "P1 ", 1, "2018-01-01", 2),   # trailing space: unknown
        line(3, None, "P1", 1, "2018-01-01", 3),  # no customer
        line(4, 99, "P9", 1, "2018-01-01", 4),   # neither key known
        line(5, 99, "P9", None, "2018-01-01", 5),  # missing quantity first
        line(6, 1, "P1", 1, "2018-01-01", 6),
    ]
    src = frames(spark, lines=lines)
    got = enrich.unmatched(src["transaction_lines"], src["customer_master"],
                           src["product_master"]).orderBy("order_id")
    assert [(r.order_id, r.reason) for r in got.collect()] == [
        (1, "unknown_product"), (2, "unknown_product"), (3, "unknown_customer"),
        (4, "unknown_both"), (5, "missing_quantity")]
    sold = enrich.enrich(src["transaction_lines"], src["customer_master"], src["product_master"])
    assert [r.order_id for r in sold.collect()] == [6]


def test_absent_columns_get_defaults(spark):
    src = frames(spark)
    customers = src["customer_master"].drop("gender")
    with_null = src["customer_master"].withColumn(
        "gender", F.when(F.col("customer_id") == 1, F.lit(None)).otherwise(F.col("gender")))
    absent = enrich.enrich_with_defaults(src["transaction_lines"], customers,
                                         src["product_master"].drop("store_name"))
    assert {r.gender for r in absent.collect()} == {"Unknown"}
    assert {r.store_name for r in absent.collect()} == {"Unknown"}
    empty_cell = enrich.enrich_with_defaults(src["transaction_lines"], with_null,
                                             src["product_master"])
    assert None in {r.gender for r in empty_cell.where("customer_id = 1").collect()}


def test_price_kept_to_the_cent(spark):
    products = PRODUCTS + [(4, "P5", "Toys", Decimal("1.01"), 3, 30, "East", "Core")]
    src = frames(spark, lines=[line(1, 1, "P5", 10, "2018-01-01")], products=products)
    sale = enrich.enrich(src["transaction_lines"], src["customer_master"],
                         src["product_master"]).first()
    assert sale.total_revenue == Decimal("10.10")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60))
def test_keys_are_consecutive_in_order(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v int")
    keyed = assign_keys(df, ["v", "id"], "k", start=7, num_partitions=4).collect()
    by_key = sorted(keyed, key=lambda r: r.k)
    assert [r.k for r in by_key] == list(range(8, 8 + len(values)))
    assert [(r.v, r.id) for r in by_key] == sorted((v, i) for i, v in enumerate(values))


def test_csv_exports_read_by_header_name(spark, tmp_path):
    from retailstar.sources.tables import read_csv_table

    src = frames(spark)
    folder = str(tmp_path)
    headers = {"product_master": {"source_row": "_c0", "product_id": "Product_ID",
                                  "product_category": "Product_Category", "price": "price$",
                                  "store_id": "storeID", "supplier_id": "supplierID",
                                  "store_name": "storeName", "supplier_name": "supplierName"}}
    renamed = src["product_master"].select(*[F.col(c).alias(h)
                                             for c, h in headers["product_master"].items()])
    renamed.write.option("header", True).csv(f"{folder}/products.csv")
    back = read_csv_table(spark, f"{folder}/products.csv", "product_master")
    assert sorted(map(tuple, back.select(*src["product_master"].columns).collect())) == \
        sorted(map(tuple, src["product_master"].collect()))
