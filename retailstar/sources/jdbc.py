"""Relational-database connector for the warehouse tables.

Star tables can be published to, or read back from, any JDBC database the
cluster can reach.  Credentials are passed as options (user and password, or
whatever integrated-login properties the driver jar supports); nothing is
prompted for.  Writes are batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append", batch_size: int = 1000) -> None:
    """Write a DataFrame to a JDBC table in batches of ``batch_size`` rows."""
    (df.write.mode(mode).option("batchsize", batch_size)
       .jdbc(url, table, properties=dict(properties or {})))


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a JDBC table, optionally split into parallel range reads."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column,
                               lowerBound=lower_bound, upperBound=upper_bound,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
