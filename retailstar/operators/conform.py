"""Conforming raw transaction lines: parse the sale date and mark each line
valid or malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import parse_date

CONFORMED_COLUMNS = ["order_id", "customer_id", "product_id", "quantity",
                     "sale_date", "ingested_at", "status"]


def line_status(sale_date, quantity):
    """'malformed_date' when the parsed date is null, else 'missing_quantity'
    when quantity is null, else 'ok'.  Zero and negative quantities are ok."""
    return (F.when(sale_date.isNull(), F.lit("malformed_date"))
            .when(quantity.isNull(), F.lit("missing_quantity"))
            .otherwise(F.lit("ok")))


def conform_lines(lines: DataFrame, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """All input lines with ``sale_date`` parsed strictly, the original text kept
    as ``sale_date_text``, and a ``status``.  Ids pass through unchanged."""
    parsed = parse_date(F.col("sale_date"), date_format)
    return (lines
            .withColumn("sale_date_text", F.col("sale_date"))
            .withColumn("sale_date", parsed)
            .withColumn("status", line_status(F.col("sale_date"), F.col("quantity"))))


def conform_transactions(lines: DataFrame) -> DataFrame:
    """One row per input line with the parsed date and its status."""
    return conform_lines(lines).select(*CONFORMED_COLUMNS)


def split_conformed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid lines, quarantined lines) of a conformed frame; the quarantine
    keeps the original date text so a line can be corrected and loaded again."""
    conformed = conform_lines(lines)
    valid = conformed.where(F.col("status") == "ok")
    quarantined = conformed.where(F.col("status") != "ok").select(
        "order_id", "customer_id", "product_id", "quantity",
        F.col("sale_date_text").alias("sale_date"), "ingested_at",
        F.col("status").alias("reason"))
    return valid, quarantined
