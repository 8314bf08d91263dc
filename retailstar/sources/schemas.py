"""Explicit schemas of the raw inputs and of the stored star schema.

Inputs are always read with these schemas, never inferred: inference would turn
a product id such as ``007`` into the integer 7.
"""

from pyspark.sql import types as T

CUSTOMER_MASTER = T.StructType([
    T.StructField("source_row", T.LongType(), False),
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("occupation", T.IntegerType()),
    T.StructField("city_category", T.StringType()),
    T.StructField("stay_in_current_city_years", T.StringType()),
    T.StructField("marital_status", T.IntegerType()),
])

PRODUCT_MASTER = T.StructType([
    T.StructField("source_row", T.LongType(), False),
    T.StructField("product_id", T.StringType(), False),
    T.StructField("product_category", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2), False),
    T.StructField("store_id", T.LongType(), False),
    T.StructField("supplier_id", T.LongType(), False),
    T.StructField("store_name", T.StringType()),
    T.StructField("supplier_name", T.StringType()),
])

TRANSACTION_LINES = T.StructType([
    T.StructField("order_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.StringType(), False),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("sale_date", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType(), False),
    T.StructField("source_file", T.StringType(), False),
])

# Attribute columns of each master, in output order.
CUSTOMER_ATTRIBUTES = ["gender", "age", "occupation", "city_category",
                       "stay_in_current_city_years", "marital_status"]
PRODUCT_ATTRIBUTES = ["product_category", "price", "store_id", "supplier_id",
                      "store_name", "supplier_name"]

# Values given to a master attribute whose column is absent from the file.
# An empty cell in a present column stays null; only a missing column is
# defaulted.
ABSENT_COLUMN_DEFAULTS = {
    "gender": "Unknown",
    "age": "Unknown",
    "occupation": 0,
    "city_category": "Unknown",
    "stay_in_current_city_years": "0",
    "marital_status": 0,
    "product_category": "Unknown",
    "price": 0,
    "store_id": 0,
    "supplier_id": 0,
    "store_name": "Unknown",
    "supplier_name": "Unknown",
}

# Maximum text lengths of the dimension columns (characters).
TEXT_LIMITS = {
    "dim_customer": {"gender": 10, "age": 10, "city_category": 5,
                     "stay_in_current_city_years": 10},
    "dim_product": {"product_id": 50, "product_category": 100},
    "dim_date": {"day_name": 20, "day_type": 20, "month_name": 20},
    "dim_store": {"store_name": 100},
    "dim_supplier": {"supplier_name": 100},
}


# Stored warehouse tables.  Dimensions keep two audit columns: when the
# member first arrived and which load added it.  The fact and the
# quarantine are partitioned by ``load_id`` (and the fact also by ``year``).
_AUDIT = [T.StructField("first_seen", T.TimestampNTZType()),
          T.StructField("load_id", T.StringType())]

STORED = {
    "dim_customer": T.StructType([
        T.StructField("customer_sk", T.LongType()), T.StructField("customer_id", T.LongType()),
        *[f for f in CUSTOMER_MASTER.fields if f.name in CUSTOMER_ATTRIBUTES], *_AUDIT]),
    "dim_product": T.StructType([
        T.StructField("product_sk", T.LongType()), T.StructField("product_id", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("price", T.DecimalType(10, 2)), *_AUDIT]),
    "dim_date": T.StructType([
        T.StructField("date_sk", T.LongType()), T.StructField("date", T.DateType()),
        *[T.StructField(c, T.IntegerType()) for c in ("year", "month", "day", "quarter",
                                                      "day_of_week")],
        *[T.StructField(c, T.StringType()) for c in ("day_name", "day_type", "month_name")],
        *_AUDIT]),
    "dim_store": T.StructType([
        T.StructField("store_sk", T.LongType()), T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()), *_AUDIT]),
    "dim_supplier": T.StructType([
        T.StructField("supplier_sk", T.LongType()), T.StructField("supplier_id", T.LongType()),
        T.StructField("supplier_name", T.StringType()), *_AUDIT]),
    "fact_sales": T.StructType([
        T.StructField("sales_sk", T.LongType()), T.StructField("order_id", T.LongType()),
        *[T.StructField(c, T.LongType()) for c in ("customer_sk", "product_sk", "date_sk",
                                                   "store_sk", "supplier_sk")],
        T.StructField("quantity", T.IntegerType()),
        T.StructField("total_revenue", T.DecimalType(12, 2)),
        T.StructField("year", T.IntegerType()), T.StructField("load_id", T.StringType())]),
    "load_log": T.StructType([
        T.StructField("load_id", T.StringType()), T.StructField("lines", T.LongType()),
        T.StructField("facts_loaded", T.LongType()),
        T.StructField("revenue", T.DecimalType(22, 2)),
        T.StructField("new_customers", T.LongType()), T.StructField("new_products", T.LongType()),
        T.StructField("first_sales_sk", T.LongType()),
        T.StructField("last_sales_sk", T.LongType()),
        T.StructField("content", T.StringType()), T.StructField("attempt", T.IntegerType())]),
    "quarantine": T.StructType([
        T.StructField("order_id", T.LongType()), T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.StringType()), T.StructField("quantity", T.IntegerType()),
        T.StructField("sale_date", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()), T.StructField("load_id", T.StringType())]),
}
