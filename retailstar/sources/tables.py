"""Readers for the three raw inputs: customer master, product master and
transaction lines, from Parquet or from CSV landing files.

Every reader applies an explicit schema.  Parquet files are read with the
schema pushed into the scan, so column pruning and filter pushdown reach the
files.  CSV files are read as text columns named by their header and cast to
the schema's types by name, because a CSV schema would otherwise bind by
position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import schemas

# Header names used by the master and transaction CSV exports, mapped to
# warehouse column names.  The first, unnamed CSV column is the row index.
CSV_COLUMN_NAMES = {
    "customer_master": {
        "": "source_row", "_c0": "source_row", "Customer_ID": "customer_id",
        "Gender": "gender", "Age": "age", "Occupation": "occupation",
        "City_Category": "city_category",
        "Stay_In_Current_City_Years": "stay_in_current_city_years",
        "Marital_Status": "marital_status",
    },
    "product_master": {
        "": "source_row", "_c0": "source_row", "Product_ID": "product_id",
        "Product_Category": "product_category", "price$": "price",
        "storeID": "store_id", "supplierID": "supplier_id",
        "storeName": "store_name", "supplierName": "supplier_name",
    },
    "transaction_lines": {
        "": "source_row", "_c0": "source_row", "orderID": "order_id",
        "Customer_ID": "customer_id", "Product_ID": "product_id",
        "quantity": "quantity", "date": "sale_date",
    },
}

# Arrival time of the first line of a file that states none.
UNDATED = "1970-01-01 00:00:00"

SCHEMAS = {
    "customer_master": schemas.CUSTOMER_MASTER,
    "product_master": schemas.PRODUCT_MASTER,
    "transaction_lines": schemas.TRANSACTION_LINES,
}


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table or folder with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def _read_master(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a master file; columns that it lacks stay absent, so that they can
    take their defaults, which null cells do not."""
    present = set(spark.read.parquet(path).columns)
    return read_table(spark, path, T.StructType([f for f in schema.fields if f.name in present]))


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    """Customer master rows, one per version, with their file position."""
    return _read_master(spark, path, schemas.CUSTOMER_MASTER)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Product master rows, one per version, with their file position."""
    return _read_master(spark, path, schemas.PRODUCT_MASTER)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Raw sales transaction lines in arrival order."""
    return read_table(spark, path, schemas.TRANSACTION_LINES)


def read_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three raw inputs stored as ``<folder>/<name>.parquet``."""
    base = folder.rstrip("/")
    return {
        "customer_master": read_customers(spark, f"{base}/customer_master.parquet"),
        "product_master": read_products(spark, f"{base}/product_master.parquet"),
        "transaction_lines": read_transactions(spark, f"{base}/transaction_lines.parquet"),
    }


def read_csv_table(spark: SparkSession, path: str, table: str,
                   column_names: dict[str, str] | None = None) -> DataFrame:
    """Read a CSV export with a header and cast its columns by name.

    Every column is first read as text (no inference); columns are renamed to
    warehouse names, cast to the table's schema with ``try_cast`` so that an
    unreadable value becomes null instead of failing the job, and columns the
    file lacks are simply absent (see ``with_default_columns``).
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("mode", "PERMISSIVE").option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(path))
    return cast_csv_columns(raw, table, column_names)


def cast_csv_columns(raw: DataFrame, table: str,
                     column_names: dict[str, str] | None = None) -> DataFrame:
    """Rename text columns read from a CSV export to warehouse names and cast
    them to the table's types by name; unknown columns are dropped.

    Sales lines without arrival times take ``UNDATED`` plus their row index in
    microseconds, which keeps the order of the file.
    """
    names = column_names or CSV_COLUMN_NAMES[table]
    wanted = {f.name: f.dataType for f in SCHEMAS[table].fields}
    columns = []
    for csv_name in raw.columns:
        target = names.get(csv_name, csv_name)
        if target in wanted:
            columns.append(F.col(f"`{csv_name}`").try_cast(wanted[target]).alias(target))
    if table == "transaction_lines" and "ingested_at" not in map(names.get, raw.columns, raw.columns):
        index = next((c for c in raw.columns if names.get(c, c) == "source_row"), None)
        row = F.col(f"`{index}`").try_cast("bigint") if index is not None else F.lit(0)
        arrival = F.timestamp_add("MICROSECOND", F.coalesce(row, F.lit(0)), F.lit(UNDATED).cast("timestamp_ntz"))
        columns.append(arrival.alias("ingested_at"))
    return raw.select(*columns)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header of the CSV files under ``path``."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path).columns


def read_csv_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three raw inputs as CSV exports ``<folder>/<name>.csv`` (a file or
    a folder of part files)."""
    base = folder.rstrip("/")
    return {name: read_csv_table(spark, f"{base}/{name}.csv", name) for name in SCHEMAS}
