"""Spark session defaults and access to the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the warehouse jobs rely on.  Adaptive execution re-plans joins at
# run time (broadcasting a side only once its measured size is below the
# threshold) and splits skewed shuffle partitions, which matters because a
# single best-selling product can hold a tenth of all sales lines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# How many tasks Spark makes at least of a scan and of a shuffle that it coalesces.
_LEAST_TASKS = ("spark.sql.files.minPartitionNum", "spark.sql.adaptive.coalescePartitions.minPartitionNum")

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "retailstar",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def at_least_tasks(spark: SparkSession, n: int) -> Iterator[None]:
    """While it is open, scans and shuffles are read by ``n`` tasks or more.

    Spark sizes tasks by compressed bytes. Narrow rows take many times those in
    memory, so tasks that sort them would otherwise spill. There are never fewer
    tasks than Spark has cores for.
    """
    before = {key: spark.conf.get(key, None) for key in _LEAST_TASKS}
    for key in _LEAST_TASKS:
        spark.conf.set(key, str(max(n, int(before[key] or 0), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is taken from the running context, or from ``spark.checkpoint.dir``;
    jobs that materialise intermediate results (surrogate keys, staged loads)
    need it.  No machine-local fallback is invented here: on a cluster only a
    shared folder keeps checkpoints readable after an executor is lost.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in a new folder below the shared
    checkpoint folder and return the table read back.

    This cuts the lineage the way a checkpoint does: later steps read the
    written rows instead of recomputing them, and a lost executor cannot
    change them.  Writing columnar Parquet once is much cheaper than an RDD
    checkpoint, which serialises rows and evaluates its input twice.  Nothing
    reads the shuffles behind the table again, so Spark drops their files at once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.parquet(path)
