"""Distinct customers of any period, answered from small stored summaries.

A summary is a mergeable sketch of the customers who bought on one day in one
store. Sketches of several days merge without counting anybody twice, so any
span of days is answered without reading a sale again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: 2**14 registers a sketch: a standard error of 0.8 %, at most 16 KB.
PRECISION = 14


def store_summaries(sales: DataFrame, path: str) -> None:
    """Write one sketch of customers for each sale date and store."""
    days = sales.groupBy("sale_date", "store_id").agg(F.hll_sketch_agg("customer_id", PRECISION).alias("customers"))
    days.write.mode("overwrite").parquet(path)


def customers_in_periods(spark: SparkSession, path: str, periods: DataFrame) -> DataFrame:
    """Estimated distinct customers of each period (`first_day`, `last_day`,
    both included), per store and, with a null store, over all stores.

    Days that no period tells apart are merged first, so long and overlapping
    periods share that work. Stores and periods without sales have no row.
    """
    edges = periods.select(F.col("first_day").alias("start")).union(periods.select(F.date_add("last_day", 1)))
    edges = edges.distinct().withColumn("end", F.lead("start").over(Window.orderBy("start")))  # two for each period at most
    days = spark.read.parquet(path)
    spans = days.join(F.broadcast(edges), (F.col("sale_date") >= F.col("start")) & (F.col("sale_date") < F.col("end")))
    spans = spans.groupBy("start", "store_id").agg(F.hll_union_agg("customers").alias("customers"))
    held = spans.join(F.broadcast(periods), F.col("start").between(F.col("first_day"), F.col("last_day")))
    stores = held.groupBy("first_day", "last_day", "store_id").agg(F.hll_union_agg("customers").alias("customers"))
    every = stores.groupBy("first_day", "last_day").agg(F.hll_union_agg("customers").alias("customers"))
    every = every.select("first_day", "last_day", F.lit(None).cast("bigint").alias("store_id"), "customers")
    return stores.union(every).withColumn("customers", F.hll_sketch_estimate("customers"))


def quarter_runs(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """All runs of one or more whole calendar quarters of the given years."""
    quarter = F.make_date(F.lit(first_year) + F.floor(F.col("id") / 4).cast("int"), (F.col("id") % 4 * 3 + 1).cast("int"), F.lit(1))
    quarters = spark.range((last_year - first_year + 1) * 4).select(quarter.alias("first_day"))
    last = quarters.select(F.date_sub(F.add_months("first_day", 3), 1).alias("last_day"))
    return quarters.join(F.broadcast(last), F.col("last_day") > F.col("first_day"))
