"""Structured Streaming over a landing folder of transaction-line files.

The masters are a fixed snapshot for the run: the stream is joined to them
with stream-static joins, which keep no state, so nothing is ever held back
or dropped for arriving late.  Every job reads new files at a bounded rate
(``max_files_per_trigger``), checkpoints its progress so a restart neither
loses nor repeats lines, and with ``available_now`` stops once the input
present at start is drained.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.measures import percent
from ..operators.enrich import classify_lines, current_masters
from ..plans.loads import classify_with_attributes, load_lines
from ..session import scratch_path
from ..sources import schemas
from ..sources.tables import cast_csv_columns, csv_header

STREAM_SALE_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "sale_date",
                       "store_id", "supplier_id", "price", "total_revenue"]
REJECT_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "sale_date",
                  "ingested_at", "reason"]


def read_transaction_stream(spark: SparkSession, folder: str,
                            max_files_per_trigger: int = 1,
                            file_format: str = "parquet") -> DataFrame:
    """Stream transaction lines from new files in ``folder``, oldest first,
    at most ``max_files_per_trigger`` files per micro-batch.

    A CSV stream binds columns by position, so the column order is taken
    from the header of the files already present; every column is read as
    text and cast by name, as for batch CSV exports.
    """
    if file_format == "csv":
        header = csv_header(spark, folder)
        text = T.StructType([T.StructField(name, T.StringType()) for name in header])
        raw = (spark.readStream.schema(text).option("header", True)
               .option("maxFilesPerTrigger", max_files_per_trigger)
               .option("ignoreLeadingWhiteSpace", False)
               .option("ignoreTrailingWhiteSpace", False).csv(folder))
        return cast_csv_columns(raw, "transaction_lines")
    return (spark.readStream.schema(schemas.TRANSACTION_LINES)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", False).format(file_format).load(folder))


def master_snapshot(customers: DataFrame, products: DataFrame,
                    checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Current master rows, fixed when a stream first starts.

    They are written once below the shared checkpoint folder. The stream's own
    ``checkpoint`` keeps their paths in a single file, so a restarted stream
    joins the same rows whatever has become of the masters.
    """
    spark = customers.sparkSession
    note = f"{checkpoint.rstrip('/')}/masters"
    schema = "customers string, products string"
    try:
        kept = spark.read.schema(schema).parquet(note).first()
    except AnalysisException:  # the stream's first start
        kept = None
    if kept is None:
        kept = [scratch_path(spark, name) for name in ("customers", "products")]
        for master, path in zip(current_masters(customers, products), kept):
            master.write.parquet(path)
        spark.createDataFrame([tuple(kept)], schema).coalesce(1).write.mode("append").parquet(note)
    return spark.read.parquet(kept[0]), spark.read.parquet(kept[1])


def classify_stream(stream: DataFrame, customers: DataFrame, products: DataFrame,
                    checkpoint: str) -> DataFrame:
    """Each streamed line with its reject reason (null for a sale), the current
    master attributes and revenue.  ``customers`` and ``products`` are the
    raw masters."""
    cust, prod = master_snapshot(customers, products, checkpoint)
    return classify_with_attributes(stream, cust, prod)


def enriched_stream(stream: DataFrame, customers: DataFrame, products: DataFrame,
                    checkpoint: str) -> DataFrame:
    """The sales of a stream: valid, matched lines with revenue."""
    return (classify_stream(stream, customers, products, checkpoint)
            .where(F.col("reason").isNull()).select(*STREAM_SALE_COLUMNS))


def rejected_stream(stream: DataFrame, customers: DataFrame, products: DataFrame,
                    checkpoint: str) -> DataFrame:
    """The lines of a stream that are not sales, with their reason and the
    date as given."""
    cust, prod = master_snapshot(customers, products, checkpoint)
    classified = classify_lines(stream, cust.select("customer_id"), prod.select("product_id", "price"))
    return (classified.where(F.col("reason").isNotNull())
            .select("order_id", "customer_id", "product_id", "quantity",
                    F.col("sale_date_text").alias("sale_date"), "ingested_at", "reason"))


def _start(df: DataFrame, path: str, checkpoint: str, name: str | None,
           available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_enrich(stream: DataFrame, customers: DataFrame, products: DataFrame,
                 output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the stream's sales to a Parquet folder; the file sink's commit log
    makes the output exactly-once across restarts."""
    return _start(enriched_stream(stream, customers, products, checkpoint), output, checkpoint,
                  None, available_now)


def start_rejects(stream: DataFrame, customers: DataFrame, products: DataFrame,
                  quarantine: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the stream's rejects to a quarantine folder, exactly once."""
    return _start(rejected_stream(stream, customers, products, checkpoint), quarantine, checkpoint,
                  None, available_now)


def start_metrics(stream: DataFrame, customers: DataFrame, products: DataFrame,
                  metrics: str, checkpoint: str, stream_name: str = "sales",
                  available_now: bool = True) -> StreamingQuery:
    """Record processed, joined and dropped counts of every micro-batch.

    Each batch's row is written to its own ``batch_id`` partition of the
    ``metrics`` folder, overwriting it if the batch is replayed after a
    restart, so totals count every line once.
    """
    cust, prod = master_snapshot(customers, products, checkpoint)
    keys_c, keys_p = cust.select("customer_id"), prod.select("product_id", "price")

    def record(batch: DataFrame, batch_id: int) -> None:
        started = time.perf_counter()
        counts = (classify_lines(batch, keys_c, keys_p)
                  .agg(F.count(F.lit(1)).alias("processed"),
                       F.count_if(F.col("reason").isNull()).alias("joined"))
                  .first())
        elapsed = time.perf_counter() - started
        row = (stream_name, int(batch_id), int(counts["processed"]), int(counts["joined"]),
               float(elapsed))
        (batch.sparkSession.createDataFrame(
            [row], "stream string, batch_id bigint, processed bigint, joined bigint, "
                   "seconds double")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("stream", "batch_id").parquet(metrics))

    writer = (stream.writeStream.foreachBatch(record)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def metrics_totals(spark: SparkSession, metrics: str) -> DataFrame:
    """Totals over all recorded micro-batches: processed, joined, dropped,
    their percentages and rows per second of processing time."""
    batches = spark.read.parquet(metrics)
    totals = batches.agg(F.coalesce(F.sum("processed"), F.lit(0)).cast("bigint").alias("processed"),
                         F.coalesce(F.sum("joined"), F.lit(0)).cast("bigint").alias("joined"),
                         F.sum("seconds").alias("_seconds"))
    return (totals.withColumn("dropped", F.col("processed") - F.col("joined"))
            .select("processed", "joined", "dropped",
                    percent("joined", "processed").alias("joined_pct"),
                    percent("dropped", "processed").alias("dropped_pct"),
                    F.try_divide(F.col("processed").cast("double"), F.col("_seconds"))
                    .alias("rows_per_second")))


def start_store_board(stream: DataFrame, customers: DataFrame, products: DataFrame,
                      board: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep sales, units and revenue per store and hour of arrival up to date.

    Every micro-batch publishes the new totals of the hours and stores it
    changed, in a partition of its own that a replay after a restart
    overwrites. Totals stay open for lines of any age; what Spark keeps for them grows by one
    small row per store and hour. Read the board with ``store_board``.
    """
    sales = classify_stream(stream, customers, products, checkpoint).where(F.col("reason").isNull())
    totals = sales.groupBy(F.to_date("ingested_at").alias("arrival_date"),
                           F.hour("ingested_at").alias("arrival_hour"), "store_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").alias("units"),
        F.sum("total_revenue").cast("decimal(22,2)").alias("revenue"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(board))

    writer = (totals.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def store_board(spark: SparkSession, board: str) -> DataFrame:
    """The latest totals of each store and hour of arrival."""
    latest = F.max_by(F.struct("sales", "units", "revenue"), "batch_id").alias("latest")
    keys = ["arrival_date", "arrival_hour", "store_id"]
    return spark.read.parquet(board).groupBy(*keys).agg(latest).select(*keys, "latest.*")


def start_load(stream: DataFrame, customers: DataFrame, products: DataFrame,
               warehouse: str, checkpoint: str, stream_name: str = "sales",
               available_now: bool = True) -> StreamingQuery:
    """Load every micro-batch into the warehouse at ``warehouse``.

    Each batch is one load whose id joins the stream's name and the batch
    id, so a batch replayed after a restart overwrites its own fact and
    quarantine partitions instead of adding to them, and new dimension
    members are written before the batch's facts.
    """
    spark = stream.sparkSession
    cust, prod = master_snapshot(customers, products, checkpoint)

    def load(batch: DataFrame, batch_id: int) -> None:
        load_lines(spark, warehouse, batch, cust, prod,
                   load_id=f"{stream_name}-{batch_id:012d}", masters_are_current=True)

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_until_drained(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for a query started with ``available_now`` to drain and stop,
    re-raising any failure of the query."""
    if timeout_seconds is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout_seconds)
    error = query.exception()
    if error is not None:
        raise error
