"""Warehouse loading: full loads, incremental loads, fact layout and the
report batch.

A load runs in this order, so that a rerun of the same load repairs a crash
at any point:

1. classify every line once (sale, or reject with its reason) and stage the
   result in the checkpoint folder, so later steps read it instead of
   recomputing the joins;
2. write rejects to ``quarantine`` (the load's partitions are replaced);
3. append unseen members to each dimension, numbered after the stored
   maximum, so issued keys and stored attributes never change;
4. re-read the dimensions, resolve the fact's surrogate keys, number the
   facts after the largest key in the load log and overwrite exactly the
   load's own ``(year, load_id)`` partitions of ``fact_sales``;
5. append the load's row to ``load_log``.

A load is known by its id and its content.  The same lines under the same id
replace all that the earlier run stored: facts, rejects, log row.  Other lines
under a used id are another delivery and get the id with the next free number
(``2017-03-01``, ``2017-03-01.2`` …), so they never touch stored facts.  A
repeat keeps its keys unless the number of its sales changed.  The log keeps
loads from listing the ever-growing partitioned tables; its latest row for an
id holds.  One writer per warehouse is assumed.
"""

from __future__ import annotations

from decimal import Decimal
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.measures import line_revenue
from ..operators.dimensions import DIM_CUSTOMER, DIM_DATE, DIMENSIONS, Dimension, insert_if_absent
from ..operators.enrich import classify_lines, classify_stored_lines, current_masters
from ..operators.facts import fact_rows, number_facts
from ..operators.keys import stored_max
from ..session import at_least_tasks, stage
from ..sources import schemas
from ..sources.schemas import STORED
from ..sources.warehouse import (Warehouse, open_warehouse, read_if_stored, read_stored,
                                 table_path)
from .reports import REPORTS, register_store_quarterly_view

FULL_LOAD = "full"
FACTS_A_TASK = 500_000  # that one task should sort, so that it needn't spill
RELOADED = "+reloaded"  # after the id of the load whose rejects were loaded later


def arrival_day(ts: Column | str = "ingested_at") -> Column:
    """Load id of a line loaded day by day: its calendar day of arrival."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyy-MM-dd")


def _load_id_column(load_id: str | None, ts: str) -> Column:
    return F.lit(load_id) if load_id is not None else arrival_day(ts)


def classify_with_attributes(lines: DataFrame, customers: DataFrame, products: DataFrame,
                             date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Every line with its reject reason and, for sales, the master
    attributes and revenue: one pass of left joins serves both outputs.
    ``customers`` may have just the ids where their attributes aren't needed."""
    cust = customers.select("customer_id", *(c for c in schemas.CUSTOMER_ATTRIBUTES if c in customers.columns))
    prod = products.select("product_id", *schemas.PRODUCT_ATTRIBUTES)
    return (classify_lines(lines, cust, prod, date_format)
            .withColumn("total_revenue", line_revenue("quantity", "price")))


def _first_sales(sales: DataFrame, master: DataFrame, key: str, attributes: list[str], with_load: bool) -> DataFrame:
    """One row per customer or product sold: the first arrival, its load if
    asked for, and the master's attributes, so that sales needn't carry those."""
    first = [F.min("ingested_at").alias("ingested_at")]
    if with_load:
        first.append(F.min_by("load_id", "ingested_at").alias("load_id"))
    return stage(sales.groupBy(key).agg(*first).join(master.select(key, *attributes), key), "first-sales")


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _read(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    return read_if_stored(spark, root, name)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The latest log row of each load."""
    log = _read(spark, root, "load_log")
    if log is None:
        return spark.createDataFrame([], STORED["load_log"])
    latest = log.groupBy("load_id").agg(F.max_by(F.struct(*log.columns), "attempt").alias("row"))
    return latest.select("row.*")


def _fact_start(logged: dict[str, Row], counts: dict[str, int]) -> int:
    """First sales_sk − 1 for the loads being written: the old one when all of
    them are repeats with as many sales as before, else after the largest key
    ever given."""
    if counts and all(i in logged for i in counts):
        before = [logged[i] for i in counts if logged[i].facts_loaded]
        if before and all(logged[i].facts_loaded == n for i, n in counts.items()):
            first = min(r.first_sales_sk for r in before)
            if max(r.last_sales_sk for r in before) - first + 1 == sum(counts.values()):
                return first - 1
    return max((r.last_sales_sk or 0 for r in logged.values()), default=0)


def _free_id(load_id: str, content: str, logged: dict[str, Row]) -> str:
    """The id itself, or numbered, that is unused or holds the same content."""
    tried, number = load_id, 1
    while tried in logged and logged[tried].content != content:
        number += 1
        tried = f"{load_id}.{number}"
    return tried


def _clear(spark: SparkSession, root: str, table: str, partitions: list[dict[str, object]]) -> None:
    """Replace stored partitions by empty ones."""
    for keys in partitions:
        schema = T.StructType([f for f in STORED[table].fields if f.name not in keys])
        folder = "/".join(f"{k}={quote(str(v), safe=' -_.~+!$&(),;@')}" for k, v in keys.items())
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{table_path(root, table)}/{folder}")


def _write_rejects(rejects: DataFrame, root: str, only_load: str | None = None) -> None:
    """Replace the stored rejects of each load. ``only_load`` tells that all are
    of this load: they needn't be dealt out then, so they are computed once."""
    if only_load is None:
        # Range-partition on the load so each load's rows sit in few tasks (few
        # files per folder) while a large load is still split across tasks.
        spread = rejects.repartitionByRange(_partitions(rejects.sparkSession), "load_id", "ingested_at")
    else:
        spread = rejects.withColumn("load_id", F.lit(only_load))
    (spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id").parquet(table_path(root, "quarantine")))


def quarantine(spark: SparkSession, root: str, rejects: DataFrame, load_id: str = FULL_LOAD) -> DataFrame:
    """Store one load's rejected lines where ``reload_rejects`` finds them,
    replacing that load's earlier ones, and return them as stored."""
    _write_rejects(rejects, root, load_id)
    stored = read_stored(spark, root, "quarantine").where(F.col("load_id") == load_id)
    return stored.select(*rejects.columns)


def load_dimension(spark: SparkSession, root: str, sales: DataFrame, dim: Dimension,
                   load_id: str = FULL_LOAD) -> DataFrame:
    """Append the members of ``sales`` that the stored dimension lacks and
    return the stored table.  Stored rows and their keys stay as they are."""
    members = _read(spark, root, dim.table)
    added = insert_if_absent(members, sales, dim, stored_max(members, dim.key))
    added.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(table_path(root, dim.table))
    return read_stored(spark, root, dim.table).select(*dim.columns)


def load_lines(spark: SparkSession, root: str, lines: DataFrame, customers: DataFrame,
               products: DataFrame, load_id: str | Column | None = None,
               masters_are_current: bool = False,
               date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Load transaction lines into the warehouse at ``root``; ``date_format``
    is how their sale dates are written.

    ``load_id`` names the load, or gives each line's load as a column; when it
    is None each line's load id is its day of arrival, so one call can
    backfill many daily loads at once with the same tables as running them one
    by one in day order.  Returns one row per load id written (see
    ``load_report``).
    """
    if not masters_are_current:
        customers, products = current_masters(customers, products)
    given = load_id if isinstance(load_id, Column) else _load_id_column(load_id, "ingested_at")
    columns = ["order_id", "customer_id", "product_id", "quantity", "sale_date", "ingested_at"]
    lines = lines.select(*columns, given.alias("load_id"))
    classified = stage(classify_stored_lines(lines, customers, products, date_format).drop("status"), "classified")
    line = F.xxhash64("order_id", "customer_id", "product_id", "quantity", "sale_date_text", "ingested_at")
    sold = F.col("reason").isNull()
    # Few rows next to the lines: what is asked of a load or a date needs no other pass over those.
    days = stage(classified.groupBy("load_id", "sale_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(line.cast("decimal(38,0)")).alias("content"),
        F.count_if(sold).alias("sales"), F.min(F.when(sold, F.col("ingested_at"))).alias("ingested_at")), "days")
    found = days.groupBy("load_id").agg(
        F.concat_ws(":", F.sum("lines"), F.sum("content")).alias("content"), F.sum("lines").alias("lines"),
        F.sum("sales").alias("sales"), F.sum(F.col("lines") - F.col("sales")).alias("rejects"),
        F.collect_set(F.when(F.col("sales") > 0, F.year("sale_date"))).alias("years")).collect()
    logged = {r.load_id: r for r in read_log(spark, root).collect()}
    ids = {r.load_id: _free_id(r.load_id, r.content, logged) for r in found}
    renamed = {old: new for old, new in ids.items() if old != new}
    if renamed:
        names = F.create_map(*(F.lit(x) for pair in renamed.items() for x in pair))
        new_id = F.coalesce(F.try_element_at(names, F.col("load_id")), F.col("load_id"))
        classified, days = classified.withColumn("load_id", new_id), days.withColumn("load_id", new_id)
    repeats = [r for r in found if ids[r.load_id] in logged]
    # What was loaded later from a repeated load's rejects is part of it again.
    reloaded = [i for i in logged for r in repeats if i.startswith(ids[r.load_id] + RELOADED)]
    stale = []
    if repeats:
        years = {ids[r.load_id]: set(r.years) for r in repeats}
        stored = _read(spark, root, "fact_sales").where(F.col("load_id").isin([*years, *reloaded]))
        stale = [{"year": r.year, "load_id": r.load_id} for r in stored.select("year", "load_id").distinct().collect()
                 if r.year not in years.get(r.load_id, set())]

    if any(r.rejects for r in found) or _read(spark, root, "quarantine") is None:
        _write_rejects(classified.where(F.col("reason").isNotNull()).select(
            "order_id", "customer_id", "product_id", "quantity",
            F.col("sale_date_text").alias("sale_date"), "ingested_at", "reason", "load_id"), root,
            ids[found[0].load_id] if len(found) == 1 else None)
    _clear(spark, root, "quarantine", [{"load_id": ids[r.load_id]} for r in repeats if not r.rejects
                                       and logged[ids[r.load_id]].lines > logged[ids[r.load_id]].facts_loaded])

    sales = classified.where(sold).select(*columns, "load_id")
    many_loads = isinstance(load_id, Column) or bool(renamed)
    sold_products = _first_sales(sales, products, "product_id", schemas.PRODUCT_ATTRIBUTES, many_loads)
    seen_in = {DIM_CUSTOMER: _first_sales(sales, customers, "customer_id", schemas.CUSTOMER_ATTRIBUTES, many_loads),
               DIM_DATE: days.where(F.col("sales") > 0)}
    for dim in DIMENSIONS:
        members = _read(spark, root, dim.table)
        seen = seen_in.get(dim, sold_products)
        added = insert_if_absent(members, seen, dim, stored_max(members, dim.key))
        if many_loads:
            natural = F.col("sale_date").alias("date") if dim.natural_key == "date" else F.col(dim.natural_key)
            first = seen.groupBy(natural).agg(F.min_by("load_id", "ingested_at").alias("load_id"))
            added = added.join(first, dim.natural_key)
        else:
            added = added.withColumn("load_id", _load_id_column(load_id, "first_seen"))
        added.write.mode("append").parquet(table_path(root, dim.table))

    dims = {dim.table: read_stored(spark, root, dim.table) for dim in DIMENSIONS}
    start = _fact_start(logged, {ids[r.load_id]: r.sales for r in found})
    tasks = sum(r.sales for r in found) // FACTS_A_TASK + 1
    with at_least_tasks(sales.sparkSession, tasks):  # the joins, the numbering and the write by year and load all sort
        facts = number_facts(fact_rows(sales, dims, keep=("load_id",), products=products), start, ("load_id",),
                             max(_partitions(spark), tasks))
        (facts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy("year", "load_id").parquet(table_path(root, "fact_sales")))
    _clear(spark, root, "fact_sales", stale)

    counted = spark.createDataFrame(
        [(ids[r.load_id], r.lines, r.sales, r.content, logged[ids[r.load_id]].attempt + 1 if ids[r.load_id] in logged else 1)
         for r in found if r.load_id is not None],  # lines without a day of arrival aren't logged
        "load_id string, lines bigint, facts_loaded bigint, content string, attempt int")
    report = _this_load_report(counted, dims, facts)
    gone = spark.createDataFrame([(i, 0, 0, Decimal(0), 0, 0, None, logged[i].last_sales_sk, "", logged[i].attempt + 1)
                                  for i in reloaded], STORED["load_log"])
    report.select(*STORED["load_log"].fieldNames()).union(gone).write.mode("append").parquet(
        table_path(root, "load_log"))
    return report.select("load_id", "lines", "facts_loaded", "revenue", "new_customers",
                         "new_products").orderBy("load_id")


def reload_rejects(spark: SparkSession, root: str, customers: DataFrame, products: DataFrame,
                   date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Try all quarantined lines again with newer masters.

    Lines that are sales now are added to the facts, as loads of their own
    named after the loads that rejected them, and leave the quarantine; the
    others stay with their present reason.  Stored facts are left as they are,
    and running it again changes nothing.  A crash between the two writes is
    repaired by running it again.  Returns every line tried, with its
    ``reason`` (null if loaded) and revenue.
    """
    customers, products = current_masters(customers, products)
    tried = stage(classify_with_attributes(_read(spark, root, "quarantine"), customers.select("customer_id"), products, date_format),
                  "retried")
    columns = ["order_id", "customer_id", "product_id", "quantity", "ingested_at", "load_id"]
    given = F.col("sale_date_text").alias("sale_date")
    loaded = tried.where(F.col("reason").isNull())
    touched = [r.load_id for r in loaded.select("load_id").distinct().collect()]
    if touched:
        load_lines(spark, root, loaded.select(*columns, given), customers, products,
                   load_id=F.concat("load_id", F.lit(RELOADED)), masters_are_current=True,
                   date_format=date_format)
    left = tried.where(F.col("reason").isNotNull()).select(*columns, given, "reason")
    kept = {r.load_id for r in left.select("load_id").distinct().collect()}
    if kept:
        _write_rejects(left, root)
    _clear(spark, root, "quarantine", [{"load_id": i} for i in touched if i not in kept])
    return tried.select(*columns[:4], given, "ingested_at", "reason",
                        F.when(F.col("reason").isNull(), F.col("total_revenue")).alias("total_revenue"))


def _this_load_report(per_load: DataFrame, dims: dict[str, DataFrame],
                      facts: DataFrame) -> DataFrame:
    """Add to each load id of one call its revenue, the members it added
    (also in a run that crashed) and the range of fact keys."""
    for table, name in (("dim_customer", "new_customers"), ("dim_product", "new_products")):
        counts = dims[table].groupBy("load_id").agg(F.count(F.lit(1)).alias(name))
        per_load = (per_load.join(counts, "load_id", "left")
                    .withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("bigint"))))
    stored = facts.groupBy("load_id").agg(F.sum("total_revenue").alias("revenue"),
                                          F.min("sales_sk").alias("first_sales_sk"),
                                          F.max("sales_sk").alias("last_sales_sk"))
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)")
    return per_load.join(stored, "load_id", "left").withColumn("revenue", revenue)


def load_report(spark: SparkSession, root: str, load_ids: list[str] | None = None) -> DataFrame:
    """Per load id, from the load log: lines received, facts loaded, their
    revenue (0 when none) and the customers and products first added by that
    load."""
    log = read_log(spark, root)
    if load_ids is not None:
        log = log.where(F.col("load_id").isin(load_ids))
    return (log.select("load_id", "lines", "facts_loaded", "revenue", "new_customers",
                       "new_products")
            .orderBy("load_id"))


def warehouse_load(spark: SparkSession, root: str, sources: dict[str, DataFrame],
                   load_id: str = FULL_LOAD, date_format: str = "yyyy-MM-dd") -> Warehouse:
    """Full batch load of the three raw inputs into a warehouse folder,
    returning the stored warehouse with its store-by-quarter view registered
    as ``store_quarterly_sales``."""
    load_lines(spark, root, sources["transaction_lines"], sources["customer_master"],
               sources["product_master"], load_id=load_id, date_format=date_format)
    wh = open_warehouse(spark, root)
    register_store_quarterly_view(wh)
    return wh


def create_star_schema(spark: SparkSession, root: str) -> Warehouse:
    """Create the empty star tables (and quarantine) of a new warehouse.

    Tables that already hold data are left untouched; starting over means
    pointing at a new folder, since stored data is never deleted here.
    """
    for name, schema in STORED.items():
        if read_if_stored(spark, root, name) is None:
            empty = spark.createDataFrame([], schema)
            writer = empty.write.mode("append")
            if name == "fact_sales":
                writer = writer.partitionBy("year", "load_id")
            elif name == "quarantine":
                writer = writer.partitionBy("load_id")
            writer.parquet(table_path(root, name))
    return open_warehouse(spark, root)


def layout_facts(spark: SparkSession, source_root: str, target_root: str,
                 table_name: str | None = None) -> DataFrame:
    """Rewrite a stored fact table clustered for selective reads.

    Rows are partitioned by sale year on disk and, within each year,
    range-partitioned and sorted by date, product, customer and store keys, so
    the facts of many small loads end in few files of narrow date ranges, and
    Parquet min/max statistics let readers skip row groups.  The load id
    becomes an ordinary column: the rewritten table is for reading, and further
    loads go to the source warehouse.  The rewrite goes to ``target_root`` (a
    fact table is never rewritten in place while it is read).  When ``table_name`` is given the result is registered as a catalog
    table and its table and column statistics are computed.  Returns per year
    the fact count and revenue, read back from the rewritten table.
    """
    facts = read_stored(spark, source_root, "fact_sales")
    order = ["year", "date_sk", "product_sk", "customer_sk", "store_sk"]
    n = _partitions(spark)
    target = table_path(target_root, "fact_sales")
    (facts.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy("year").parquet(target))
    if table_name:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        spark.catalog.createTable(table_name, path=target, source="parquet")
        spark.sql(f"MSCK REPAIR TABLE {table_name}")
        spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS FOR ALL COLUMNS")
    return yearly_totals(read_stored(spark, target_root, "fact_sales"))


def yearly_totals(facts: DataFrame) -> DataFrame:
    """Fact rows and revenue per sale year."""
    return (facts.groupBy("year").agg(F.count(F.lit(1)).alias("facts"),
                                      F.sum("total_revenue").alias("revenue"))
            .orderBy("year"))


def report_batch(spark: SparkSession, wh: Warehouse, output_root: str) -> DataFrame:
    """Run every report with its defaults over one warehouse, writing each to
    its own folder (replacing earlier output), and return the row counts read
    back from the written folders."""
    counts = []
    for name, report in REPORTS.items():
        path = f"{output_root.rstrip('/')}/{name}"
        report(wh).write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")
