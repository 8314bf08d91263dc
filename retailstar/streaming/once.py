"""Sales of a transaction stream that count redelivered lines once.

Lines are remembered for a limited time, so what the stream keeps does not
grow with its age. Each micro-batch reads the memory that the batch before it
wrote and writes its own; both it and the sales of a batch are overwritten
when the batch is repeated after a restart, so progress, memory and output
always agree.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import stage
from .transactions import classify_stream

LINE = ["order_id", "customer_id", "product_id", "quantity", "sale_date"]
MEMORY = "order_id bigint, customer_id bigint, product_id string, quantity int, sale_date date, ingested_at timestamp_ntz, source_file string"


def mark_redelivered(lines: DataFrame, hours: int) -> DataFrame:
    """Add ``redelivered``: an earlier equal line came in another file at most
    ``hours`` before. Files order lines that arrived at the same time."""
    arrival = Window.partitionBy(*LINE).orderBy("ingested_at", "source_file")
    before = F.lag(F.struct("ingested_at", "source_file")).over(arrival)
    lines = lines.withColumn("before", before)
    # The latest line from another file stands before the run of lines from this one.
    other = F.when(F.col("before.source_file") != F.col("source_file"), F.col("before.ingested_at"))
    lines = lines.withColumn("other", other).withColumn("other", F.last("other", ignorenulls=True).over(arrival))
    recent = F.col("other") >= F.col("ingested_at") - F.make_dt_interval(hours=F.lit(hours))
    return lines.withColumn("redelivered", F.coalesce(recent, F.lit(False))).drop("before", "other")


def start_sales_once(stream: DataFrame, customers: DataFrame, products: DataFrame, output: str,
                     checkpoint: str, hours: int = 168, available_now: bool = True) -> StreamingQuery:
    """Write the stream's sales but for redelivered lines, which are
    remembered for ``hours``. Lines must arrive in order of ``ingested_at``."""
    sales = classify_stream(stream, customers, products, checkpoint).where(F.col("reason").isNull())
    sales = sales.select(*LINE, "ingested_at", "source_file", "total_revenue")
    memory = f"{checkpoint.rstrip('/')}/remembered"

    def load(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            known = spark.read.schema(MEMORY).parquet(f"{memory}-{(batch_id + 1) % 2}")
            known.inputFiles()
        except AnalysisException:  # the first batch
            known = spark.createDataFrame([], MEMORY)
        old = known.withColumn("total_revenue", F.lit(None).cast("decimal(12,2)")).withColumn("new", F.lit(False))
        marked = stage(mark_redelivered(old.union(batch.withColumn("new", F.lit(True))), hours), "marked")
        (marked.where("new and not redelivered").select(*batch.columns, F.lit(batch_id).cast("bigint").alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(output))
        newest = marked.agg(F.max("ingested_at").alias("newest"))
        recent = F.col("ingested_at") >= F.col("newest") - F.make_dt_interval(hours=F.lit(hours))
        kept = marked.join(F.broadcast(newest)).where(recent).select(*known.columns).distinct()
        kept.write.mode("overwrite").parquet(f"{memory}-{batch_id % 2}")

    writer = sales.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
