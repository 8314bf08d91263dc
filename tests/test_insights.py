"""Analyses of sales and plain input files, on small rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailstar.functions.calendar import parse_date
from retailstar.plans import loads
from retailstar.sources.tables import read_csv_sources
from retailstar.streaming.transactions import master_snapshot

from .fixture import CUSTOMERS, frames


@pytest.mark.parametrize("text,day", [("31/12/2018", dt.date(2018, 12, 31)), ("31/02/2018", None), ("7/6/2016", None),
                                      ("2018-12-31", None), ("31/12/2018 ", None), ("31/12/2018\n", None), ("", None), (None, None)])
def test_dates_in_a_stated_format(spark, text, day):
    rows = spark.createDataFrame([(text,)], "text string")
    assert rows.select(parse_date("text", "dd/MM/yyyy")).first()[0] == day


def test_plain_files_load_in_file_order(spark, scratch):
    files = {
        "customer_master": ",Customer_ID,Age\n0,7,18-25\n1,8,\n",
        "product_master": ",Product_ID,price$,storeID,supplierID\n0,007,2.50,1,1\n1,008,99999999.99,1,1\n",
        "transaction_lines": ",orderID,Customer_ID,Product_ID,quantity,date\n"
                             "1,2,7,007,1,02/01/2018\n0,1,8,007,2,03/01/2018\n2,3,7,008,2000,03/01/2018\n3,4,7,007,1,2018-01-03\n",
    }
    for name, text in files.items():
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write(text)
    wh = loads.warehouse_load(spark, f"{scratch}/warehouse", read_csv_sources(spark, scratch), date_format="dd/MM/yyyy")
    assert [(r.customer_id, r.gender, r.age) for r in wh.dim_customer.orderBy("customer_sk").collect()] == [
        (8, "Unknown", None), (7, "Unknown", "18-25")]
    rejects = spark.read.parquet(f"{scratch}/warehouse/quarantine").select("order_id", "reason").collect()
    assert sorted(map(tuple, rejects)) == [(3, "oversized_revenue"), (4, "malformed_date")]


def test_restarted_stream_keeps_its_masters(spark, scratch):
    s = frames(spark)
    first, _ = master_snapshot(s["customer_master"], s["product_master"], scratch)
    newer = frames(spark, customers=[*CUSTOMERS, (9, 1, "F", "55+", 4, "A", "1", 0)])
    again, _ = master_snapshot(newer["customer_master"], newer["product_master"], scratch)
    age = F.col("customer_id") == 1
    assert first.where(age).first().age == again.where(age).first().age == "18-25"
