"""Warehouse storage: where the star tables live and how they are opened.

A warehouse is a folder holding one Parquet table per star table:

* ``dim_customer``, ``dim_product``, ``dim_date``, ``dim_store``,
  ``dim_supplier`` – one row per member, appended to by later loads;
* ``fact_sales`` – partitioned by ``year`` (the sale year) and ``load_id``, so
  a replayed load overwrites exactly its own partitions and a year filter
  prunes whole folders;
* ``quarantine`` – rejected lines with their reason, partitioned by load;
* ``load_log`` – one small row per load: its line, fact and revenue totals,
  the members it added and the range of ``sales_sk`` it was given.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from .schemas import STORED

STAR_TABLES = ["dim_customer", "dim_product", "dim_date", "dim_store", "dim_supplier",
               "fact_sales"]


def table_path(root: str, name: str) -> str:
    """Folder of one warehouse table."""
    return f"{root.rstrip('/')}/{name}"


@dataclass
class Warehouse:
    """The six star tables as DataFrames, read from storage or derived."""

    fact_sales: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_date: DataFrame
    dim_store: DataFrame
    dim_supplier: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(Warehouse)}

    def facts(self, *columns: str) -> DataFrame:
        """These columns of the sales fact."""
        return self.fact_sales.select(*columns)

    @property
    def dims(self) -> dict[str, DataFrame]:
        return {k: v for k, v in self.tables().items() if k != "fact_sales"}

    def register_views(self, prefix: str = "") -> None:
        """Expose every table as a temporary view for SQL users."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema: no footer inference,
    and partition columns keep their declared types."""
    return spark.read.schema(STORED[name]).parquet(table_path(root, name))


def read_if_stored(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A stored table, or None when nothing has been written there yet."""
    from pyspark.errors import AnalysisException

    try:
        df = read_stored(spark, root, name)
        df.inputFiles()
    except AnalysisException:
        return None
    return df


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Read a stored warehouse.  Partition folders of the fact are discovered
    from their names, so filters on ``year`` or ``load_id`` prune folders."""
    return Warehouse(**{name: read_stored(spark, root, name) for name in STAR_TABLES})


def create_warehouse(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a catalog database for the warehouse if missing and select it."""
    location_clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location_clause}")
    spark.catalog.setCurrentDatabase(database)
