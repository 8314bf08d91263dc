"""A ten-line golden data set: made-up customers, products and sales lines
built for these tests, with known answers for every report."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from retailstar.sources import schemas

CUSTOMERS = [
    # source_row, customer_id, gender, age, occupation, city, stay, marital
    (0, 1, "F", "18-25", 4, "A", "1", 0),
    (1, 2, "M", "26-35", 7, "B", "2", 0),
    (2, 3, "F", "55+", 7, "C", "4+", 1),
    (3, 2, "M", "26-35", 7, "C", "3", 1),   # a newer version of customer 2
    (4, 4, "M", "36-45", 1, "A", "0", 1),   # never buys
]

PRODUCTS = [
    # source_row, product_id, category, price, store_id, supplier_id, store, supplier
    (0, "P1", "Grocery", Decimal("10.00"), 1, 10, "North", "Acme"),
    (1, "P2", "Grocery", Decimal("2.50"), 1, 20, "North", "Bolt"),
    (2, "P3", "Toys", Decimal("20.00"), 2, 10, "South", "Acme"),
    (3, "P4", "Toys", Decimal("5.00"), 3, 30, "East", "Core"),   # never sells
]

_LINES = [
    # order, customer, product, quantity, sale date
    (100, 1, "P1", 1, "2016-12-31"),
    (101, 1, "P1", 2, "2017-01-02"),
    (101, 1, "P2", 8, "2017-01-02"),
    (102, 2, "P1", 3, "2017-04-01"),
    (103, 2, "P2", 12, "2017-04-03"),
    (104, 3, "P3", 1, "2017-07-02"),
    (104, 3, "P3", 1, "2017-07-02"),   # an exact repeat, kept
    (105, 3, "P1", 4, "2017-07-03"),
    (106, 9, "P1", 1, "2017-07-04"),   # unknown customer
    (107, 1, "P9", 1, "2017-07-05"),   # unknown product
]


def _arrival(i: int, day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=8, minutes=i)


LINES = [(o, c, p, q, d, _arrival(i, d) if i != 6 else _arrival(5, d), f"file{i // 4}")
         for i, (o, c, p, q, d) in enumerate(_LINES)]


def frames(spark, lines=None, customers=None, products=None):
    return {
        "customer_master": spark.createDataFrame(customers or CUSTOMERS, schemas.CUSTOMER_MASTER),
        "product_master": spark.createDataFrame(products or PRODUCTS, schemas.PRODUCT_MASTER),
        "transaction_lines": spark.createDataFrame(lines or LINES, schemas.TRANSACTION_LINES),
    }


def write_sources(spark, folder, **kwargs):
    """Store the fixture as the three Parquet inputs in ``folder``."""
    for name, df in frames(spark, **kwargs).items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def line(order, customer, product, quantity, day, minute=0, file="extra"):
    """One more sales line, arriving ``minute`` minutes after 2020-01-01 09:00."""
    arrival = dt.datetime(2020, 1, 1, 9) + dt.timedelta(minutes=minute)
    return (order, customer, product, quantity, day, arrival, file)
