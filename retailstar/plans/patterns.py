"""What customers buy together, one after the other, and for how long; and
when a product's revenue moves to another level."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage


def product_bundles(sales: DataFrame, percent: int = 5) -> DataFrame:
    """All sets of two or more products that at least ``percent`` % of the
    customers own, whatever their size, with the exact number of owners."""
    baskets = stage(sales.groupBy("customer_id").agg(F.collect_set("product_id").alias("items")), "baskets")
    everybody = baskets.count()
    if not everybody:
        return baskets.select(F.col("items").alias("products"), F.lit(0).cast("bigint").alias("customers")).limit(0)
    # A little below the limit, so that rounding can't lose a set; the exact test follows.
    found = FPGrowth(itemsCol="items", minSupport=percent / 100 * (1 - 1e-9)).fit(baskets).freqItemsets
    return found.where((F.size("items") > 1) & (F.col("freq") * 100 >= everybody * percent)).select(
        F.array_sort("items").alias("products"), F.col("freq").alias("customers"))


def purchase_sequences(sales: DataFrame, percent: int = 5) -> DataFrame:
    """All sequences of two or more products that at least ``percent`` % of
    the customers bought in that order on strictly later dates, whatever their
    length, with the exact number of such customers."""
    bought = sales.select("customer_id", "sale_date", "product_id").distinct()
    everybody = bought.select("customer_id").distinct().count()
    if not everybody:
        return bought.select(F.array("product_id").alias("products"), F.lit(0).cast("bigint").alias("customers")).limit(0)
    # Products that too few customers bought are in no such sequence.
    common = bought.groupBy("product_id").agg(F.count_distinct("customer_id").alias("n")).where(F.col("n") * 100 >= everybody * percent)
    days = bought.join(common.select("product_id"), "product_id", "left_semi").groupBy("customer_id", "sale_date").agg(F.collect_set("product_id").alias("items"))
    dated = F.array_sort(F.collect_list(F.struct("sale_date", "items")))
    histories = days.groupBy("customer_id").agg(F.transform(dated, lambda day: day["items"]).alias("sequence"))
    histories = stage(histories, "histories")
    known = histories.count()
    if not known:
        return bought.select(F.array("product_id").alias("products"), F.lit(0).cast("bigint").alias("customers")).limit(0)
    share = min(1.0, everybody * percent / 100 / known * (1 - 1e-9))
    found = PrefixSpan(minSupport=share, maxPatternLength=2**31 - 1, sequenceCol="sequence").findFrequentSequentialPatterns(histories)
    single = F.forall("sequence", lambda items: F.size(items) == 1) & (F.size("sequence") > 1)
    return found.where(single & (F.col("freq") * 100 >= everybody * percent)).select(
        F.flatten("sequence").alias("products"), F.col("freq").alias("customers"))


def customer_survival(sales: DataFrame, lapse_days: int = 365) -> DataFrame:
    """Share of each monthly group of new customers that keeps buying for at
    least so many months (Kaplan-Meier estimate).

    A customer lapsed when the last sale lies more than ``lapse_days`` before
    the latest of all sales; the others may still return, and count as long
    as they were seen.
    """
    spans = stage(sales.groupBy("customer_id").agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last")), "spans")
    latest = spans.agg(F.max("last")).first()[0]
    months = (F.year("last") - F.year("first")) * 12 + F.month("last") - F.month("first")
    ended = spans.groupBy(F.trunc("first", "month").alias("cohort_month"), months.alias("month_number")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.date_diff(F.lit(latest).cast("date"), "last") > lapse_days).alias("lapsed"))
    every = ended.groupBy("cohort_month").agg(F.explode(F.sequence(F.lit(0), F.max("month_number"))).alias("month_number"))
    counted = every.join(ended, ["cohort_month", "month_number"], "left").fillna(0, ["customers", "lapsed"])
    cohort = Window.partitionBy("cohort_month")  # a row a month
    staying = F.sum("customers").over(cohort.orderBy(F.desc("month_number")))
    counted = counted.withColumn("at_risk", staying)
    kept = F.product(1 - F.col("lapsed") / F.col("at_risk")).over(cohort.orderBy("month_number"))
    return counted.select("cohort_month", "month_number", "at_risk", "lapsed", kept.alias("survival"))


def level_cuts(values: np.ndarray, shortest: int = 28) -> list[int]:
    """Where to cut a series so that the squared distances from the mean of
    each run, plus a penalty for each cut, are as small as possible. No run is
    shorter than ``shortest``; of equal solutions one with the fewest cuts."""
    n = len(values)
    if n < 2 * shortest or (values == values[0]).all():
        return []
    penalty = values.var(ddof=1) * np.log(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    best, cuts, back = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = -penalty
    cuts[0] = -1
    # Ends less than ``shortest`` apart can't bound the same run, so their best starts are found together.
    for first in range(shortest, n + 1, shortest):
        end = np.arange(first, min(first + shortest, n + 1))
        start = np.arange(end[-1] - shortest + 1)
        length = end[:, None] - start
        cost = best[start] + penalty + squares[end, None] - squares[start] - (sums[end, None] - sums[start]) ** 2 / length
        cost[length < shortest] = np.inf
        near = cost <= cost.min(axis=1, keepdims=True) + 1e-9 * squares[n]
        at = np.where(near, cuts[start], n).argmin(axis=1)
        best[end], cuts[end], back[end] = cost[np.arange(len(end)), at], cuts[at] + 1, at
    found = []
    while n := back[n]:
        found.append(int(n))
    return found[::-1]


def revenue_level_shifts(sales: DataFrame, shortest: int = 28) -> DataFrame:
    """Dates on which a product's daily revenue moved to another level, with
    the mean before and after. Only days with sales count."""

    def shifts(series: pa.Table) -> pa.Table:
        series = series.sort_by("sale_date")
        values = series["revenue"].to_numpy()
        edges = [0, *level_cuts(values, shortest), len(values)]
        means = [values[a:b].mean() for a, b in zip(edges, edges[1:])]
        first = series.take(pa.array(edges[1:-1], pa.int64()))
        return pa.table({"product_id": first["product_id"], "shift_date": first["sale_date"],
                         "mean_before": pa.array(means[:-1], pa.float64()), "mean_after": pa.array(means[1:], pa.float64())})

    daily = sales.groupBy("product_id", "sale_date").agg(F.sum("total_revenue").cast("double").alias("revenue"))
    # Products that sold on too few days for two runs needn't go to Python.
    days = F.count(F.lit(1)).over(Window.partitionBy("product_id"))
    daily = daily.withColumn("days", days).where(F.col("days") >= 2 * shortest).drop("days")
    # A product has a row a day at most, so its series fits a task.
    return daily.groupBy("product_id").applyInArrow(shifts, "product_id string, shift_date date, mean_before double, mean_after double")
