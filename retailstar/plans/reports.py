"""The warehouse reports, as DataFrame code over a star schema.

Each report takes a ``Warehouse`` and returns a DataFrame with its documented
columns.  Facts are aggregated to the report's grain before being joined to
large dimensions where the grain allows it, so the big shuffles carry partial
aggregates instead of fact rows.  Rank ties are broken in a fixed ascending
order so that reruns return the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import half_year, season
from ..functions.measures import growth_pct, line_mean, spike_status, volatility_pct
from ..operators.analytics import (co_occurrence, period_change, previous_period,
                                   rank_within, top_co_occurring, top_k_per_group)
from ..session import stage
from ..sources.warehouse import Warehouse


def _revenue_sum(name: str = "total_revenue"):
    return F.sum("total_revenue").alias(name)


def _money(col, name: str):
    """A money total in the warehouse's sum type, decimal(22,2)."""
    return col.cast("decimal(22,2)").alias(name)


def _quantity_sum(name: str = "total_quantity"):
    return F.sum("quantity").cast("bigint").alias(name)


def _fact(wh: Warehouse, *cols: str) -> DataFrame:
    return wh.facts(*cols)


def _with_dates(facts: DataFrame, wh: Warehouse, *date_cols: str) -> DataFrame:
    return facts.join(wh.dim_date.select("date_sk", *date_cols), "date_sk")


def _names(wh: Warehouse, facts: DataFrame) -> DataFrame:
    """Attach store and supplier names (the dimension names) to fact rows."""
    return (facts.join(wh.dim_store.select("store_sk", "store_name"), "store_sk")
            .join(wh.dim_supplier.select("supplier_sk", "supplier_name"), "supplier_sk"))


# --- top products ---------------------------------------------------------

def _top_products(wh: Warehouse, k: int, with_quantity: bool) -> DataFrame:
    keys = ["year", "month", "month_name", "day_type"]
    measures = [_revenue_sum()] + ([_quantity_sum()] if with_quantity else [])
    daily = _with_dates(_fact(wh, "date_sk", "product_sk", "total_revenue", "quantity"),
                        wh, *keys)
    per_product = (daily.groupBy(*keys, "product_sk").agg(*measures)
                   .join(wh.dim_product.select("product_sk", "product_id", "product_category"),
                         "product_sk"))
    return top_k_per_group(per_product, ["year", "month", "day_type"], "total_revenue", k,
                           ["product_id"], "revenue_rank")


def top_products_by_day_type(wh: Warehouse, k: int = 5) -> DataFrame:
    """Top ``k`` products by revenue per year, month and weekday/weekend."""
    return (_top_products(wh, k, with_quantity=False)
            .select("year", "month", "month_name", "day_type", "product_id",
                    "product_category", "total_revenue", "revenue_rank")
            .orderBy("year", "month", "day_type", "revenue_rank"))


def top_products_with_quantity(wh: Warehouse, k: int = 5) -> DataFrame:
    """Top ``k`` products per year, month and day type, with units sold."""
    return (_top_products(wh, k, with_quantity=True)
            .select("year", "month", "day_type", "product_id", "product_category",
                    "total_revenue", "total_quantity", "revenue_rank")
            .orderBy("year", "month", "day_type", "revenue_rank"))


# --- customer segments ----------------------------------------------------

def _per_customer(wh: Warehouse) -> DataFrame:
    """Revenue, lines and units per customer: the fact pre-aggregated to the
    grain of the customer dimension before it is joined."""
    return (_fact(wh, "customer_sk", "total_revenue", "quantity")
            .groupBy("customer_sk")
            .agg(F.sum("total_revenue").alias("_revenue"),
                 F.count(F.lit(1)).alias("_lines"),
                 F.sum("quantity").alias("_quantity")))


def _segment_totals(wh: Warehouse, keys: list[str], names: dict[str, str]) -> DataFrame:
    per_customer = _per_customer(wh).join(wh.dim_customer.select("customer_sk", *keys),
                                          "customer_sk")
    revenue = F.sum("_revenue")
    return per_customer.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(names["customers"]),
        _money(revenue, names["revenue"]),
        F.try_divide(revenue.cast("double"), F.sum("_lines").cast("double")).alias(names["mean"]),
        F.sum("_quantity").cast("bigint").alias("total_quantity"))


def sales_by_demographics(wh: Warehouse) -> DataFrame:
    """Customers, revenue, mean line value and units per gender, age band and
    city class."""
    return (_segment_totals(wh, ["gender", "age", "city_category"],
                            {"customers": "customer_count", "revenue": "total_purchase_amount",
                             "mean": "avg_purchase_amount"})
            .orderBy(F.col("total_purchase_amount").desc()))


def sales_by_stay_gender(wh: Warehouse) -> DataFrame:
    """Customers, revenue, mean line value and units by years in the current
    city and gender."""
    totals = _segment_totals(wh, ["stay_in_current_city_years", "gender"],
                             {"customers": "customer_count", "revenue": "total_revenue",
                              "mean": "avg_purchase_amount"})
    return totals.orderBy("stay_in_current_city_years", "gender")


def approx_segment_customers(wh: Warehouse, relative_sd: float = 0.01) -> DataFrame:
    """Spend per gender, age band and city class with an approximate count of
    distinct customers (HyperLogLog++); the money and unit totals are exact."""
    facts = _fact(wh, "customer_sk", "total_revenue", "quantity").join(
        wh.dim_customer.select("customer_sk", "gender", "age", "city_category"), "customer_sk")
    return (facts.groupBy("gender", "age", "city_category").agg(
        F.approx_count_distinct("customer_sk", relative_sd).cast("bigint").alias("customer_count"),
        _revenue_sum("total_purchase_amount"),
        line_mean("total_revenue").alias("avg_purchase_amount"),
        _quantity_sum())
        .orderBy(F.col("total_purchase_amount").desc()))


def category_sales_by_occupation(wh: Warehouse) -> DataFrame:
    """Revenue, units and distinct customers per occupation and category."""
    per_pair = (_fact(wh, "customer_sk", "product_sk", "total_revenue", "quantity")
                .join(wh.dim_product.select("product_sk", "product_category"), "product_sk")
                .groupBy("customer_sk", "product_category")
                .agg(F.sum("total_revenue").alias("_revenue"), F.sum("quantity").alias("_quantity"))
                .join(wh.dim_customer.select("customer_sk", "occupation"), "customer_sk"))
    return (per_pair.groupBy("occupation", "product_category").agg(
        _money(F.sum("_revenue"), "total_sales"),
        F.sum("_quantity").cast("bigint").alias("total_quantity"),
        F.count(F.lit(1)).alias("unique_customers"))
        .orderBy(F.col("occupation").asc_nulls_first(), F.col("total_sales").desc()))


def _per_order(wh: Warehouse, *date_cols: str) -> DataFrame:
    """Facts reduced to one row per (period, customer, order) with revenue,
    units and lines, so segment reports shuffle orders, not lines, to the
    customer dimension."""
    return (_with_dates(_fact(wh, "date_sk", "customer_sk", "order_id", "total_revenue",
                              "quantity"), wh, *date_cols)
            .groupBy(*date_cols, "customer_sk", "order_id")
            .agg(F.sum("total_revenue").alias("_revenue"), F.sum("quantity").alias("_quantity"),
                 F.count(F.lit(1)).alias("_lines")))


def quarterly_sales_by_gender_age(wh: Warehouse) -> DataFrame:
    """Quarterly revenue, units and distinct orders per gender and age band."""
    orders = (_per_order(wh, "year", "quarter")
              .join(wh.dim_customer.select("customer_sk", "gender", "age"), "customer_sk"))
    return (orders.groupBy("year", "quarter", "gender", "age").agg(
        _money(F.sum("_revenue"), "total_purchases"),
        F.sum("_quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("order_id").alias("total_orders"))
        .orderBy("year", "quarter", F.col("total_purchases").desc()))


def top_occupations_by_category(wh: Warehouse, k: int = 5) -> DataFrame:
    """For each category, the ``k`` occupations bringing the most revenue."""
    totals = (_fact(wh, "customer_sk", "product_sk", "total_revenue")
              .join(wh.dim_customer.select("customer_sk", "occupation"), "customer_sk")
              .join(wh.dim_product.select("product_sk", "product_category"), "product_sk")
              .groupBy("product_category", "occupation").agg(_revenue_sum("total_sales")))
    return (top_k_per_group(totals, ["product_category"], "total_sales", k, ["occupation"],
                            "sales_rank")
            .select("occupation", "product_category", "total_sales", "sales_rank")
            .orderBy(F.col("product_category").asc_nulls_first(), "sales_rank"))


def monthly_sales_by_city_marital(wh: Warehouse) -> DataFrame:
    """Monthly revenue, distinct customers and mean line value per city class
    and marital status, over all years."""
    facts = (_with_dates(_fact(wh, "date_sk", "customer_sk", "total_revenue"), wh,
                         "year", "month")
             .groupBy("year", "month", "customer_sk")
             .agg(F.sum("total_revenue").alias("_revenue"), F.count(F.lit(1)).alias("_lines"))
             .join(wh.dim_customer.select("customer_sk", "city_category", "marital_status"),
                   "customer_sk"))
    revenue = F.sum("_revenue")
    return (facts.groupBy("year", "month", "city_category", "marital_status").agg(
        _money(revenue, "total_revenue"),
        F.count(F.lit(1)).alias("unique_customers"),
        F.try_divide(revenue.cast("double"), F.sum("_lines").cast("double"))
        .alias("avg_purchase_value"))
        .orderBy("year", "month", F.col("total_revenue").desc()))


def top_cities_by_category(wh: Warehouse, k: int = 5) -> DataFrame:
    """For each category, the ``k`` city classes with the most revenue."""
    totals = (_fact(wh, "customer_sk", "product_sk", "total_revenue")
              .join(wh.dim_customer.select("customer_sk", "city_category"), "customer_sk")
              .join(wh.dim_product.select("product_sk", "product_category"), "product_sk")
              .groupBy("product_category", "city_category").agg(_revenue_sum()))
    return (top_k_per_group(totals, ["product_category"], "total_revenue", k, ["city_category"],
                            "revenue_rank")
            .select("city_category", "product_category", "total_revenue", "revenue_rank")
            .orderBy(F.col("product_category").asc_nulls_first(), "revenue_rank"))


def day_type_sales_by_age(wh: Warehouse) -> DataFrame:
    """Weekend against weekday revenue, units, distinct orders and mean line
    value per age band and year."""
    orders = (_per_order(wh, "year", "day_type")
              .join(wh.dim_customer.select("customer_sk", "age"), "customer_sk"))
    revenue = F.sum("_revenue")
    return (orders.groupBy("year", "age", "day_type").agg(
        _money(revenue, "total_sales"),
        F.sum("_quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("order_id").alias("total_orders"),
        F.try_divide(revenue.cast("double"), F.sum("_lines").cast("double"))
        .alias("avg_order_value"))
        .orderBy("year", F.col("age").asc_nulls_first(), "day_type"))


# --- growth ---------------------------------------------------------------

def monthly_category_growth(wh: Warehouse) -> DataFrame:
    """Month-over-month revenue growth per category against the category's
    previous month with sales (across year ends and gaps)."""
    monthly = (_with_dates(_fact(wh, "date_sk", "product_sk", "total_revenue"), wh,
                           "year", "month")
               .join(wh.dim_product.select("product_sk", "product_category"), "product_sk")
               .groupBy("year", "month", "product_category")
               .agg(_revenue_sum("current_month_revenue")))
    with_prev = previous_period(monthly, ["product_category"], ["year", "month"],
                                "current_month_revenue", "previous_month_revenue")
    return (with_prev.withColumn("growth_percentage",
                                 growth_pct("current_month_revenue", "previous_month_revenue"))
            .orderBy(F.col("product_category").asc_nulls_first(), "year", "month"))


def quarterly_store_growth(wh: Warehouse, year: int = 2017) -> DataFrame:
    """Quarter-over-quarter revenue growth per store within one year.  The
    year filter is applied to the fact's partition column, so other years'
    folders are never read, and it precedes the lag: a store's first quarter
    of the year has no previous quarter."""
    facts = _fact(wh, "year", "date_sk", "store_sk", "total_revenue").where(F.col("year") == year).drop("year")
    quarterly = (_with_dates(facts, wh, "year", "quarter")
                 .groupBy("year", "quarter", "store_sk")
                 .agg(_revenue_sum("current_quarter_revenue"))
                 .join(wh.dim_store.select("store_sk", "store_name"), "store_sk"))
    with_prev = previous_period(quarterly, ["store_sk"], ["quarter"], "current_quarter_revenue",
                                "previous_quarter_revenue")
    return (with_prev.withColumn("growth_rate_percentage",
                                 growth_pct("current_quarter_revenue", "previous_quarter_revenue"))
            .select("year", "quarter", "store_name", "current_quarter_revenue",
                    "previous_quarter_revenue", "growth_rate_percentage")
            .orderBy(F.col("store_name").asc_nulls_first(), "quarter"))


# --- store, supplier and product drill-downs --------------------------------

def supplier_sales_by_store_product(wh: Warehouse) -> DataFrame:
    """Revenue, units and distinct orders from store name to supplier name to
    product; ids sharing a name merge."""
    facts = (_names(wh, _fact(wh, "store_sk", "supplier_sk", "product_sk", "order_id",
                              "total_revenue", "quantity"))
             .join(wh.dim_product.select("product_sk", "product_id", "product_category"),
                   "product_sk"))
    return (facts.groupBy("store_name", "supplier_name", "product_id", "product_category").agg(
        _revenue_sum("total_sales"), _quantity_sum(),
        F.count_distinct("order_id").alias("total_orders"))
        .orderBy(F.col("store_name").asc_nulls_first(), F.col("supplier_name").asc_nulls_first(),
                 F.col("total_sales").desc()))


def seasonal_product_sales(wh: Warehouse) -> DataFrame:
    """Monthly product revenue and units with the month's season."""
    monthly = (_with_dates(_fact(wh, "date_sk", "product_sk", "total_revenue", "quantity"), wh,
                           "year", "quarter", "month", "month_name")
               .groupBy("year", "quarter", "month", "month_name", "product_sk")
               .agg(_revenue_sum("total_sales"), _quantity_sum())
               .join(wh.dim_product.select("product_sk", "product_id", "product_category"),
                     "product_sk"))
    return (monthly.withColumn("season", season("month"))
            .select("year", "quarter", "month_name", "product_id", "product_category",
                    "total_sales", "total_quantity", "season")
            .orderBy(F.col("product_category").asc_nulls_first(), "year", "quarter"))


def _monthly_name_pair_revenue(wh: Warehouse) -> DataFrame:
    facts = _with_dates(_fact(wh, "date_sk", "store_sk", "supplier_sk", "total_revenue"), wh,
                        "year", "month")
    # Aggregate per store and supplier key first (a dozen by forty cells per
    # month), then merge namesakes.
    per_ids = (facts.groupBy("store_sk", "supplier_sk", "year", "month")
               .agg(F.sum("total_revenue").alias("_revenue")))
    return (_names(wh, per_ids).groupBy("store_name", "supplier_name", "year", "month")
            .agg(_money(F.sum("_revenue"), "monthly_revenue")))


def monthly_revenue_change(wh: Warehouse) -> DataFrame:
    """Monthly revenue per store and supplier name with the previous month
    with sales and the absolute change from it."""
    monthly = _monthly_name_pair_revenue(wh)
    return (period_change(monthly, ["store_name", "supplier_name"], ["year", "month"],
                          "monthly_revenue", "previous_month_revenue", "revenue_change")
            .select("store_name", "supplier_name", "year", "month", "monthly_revenue",
                    "previous_month_revenue", "revenue_change"))


def revenue_volatility(wh: Warehouse) -> DataFrame:
    """Mean, sample deviation and coefficient of variation of monthly revenue
    per store and supplier name, leaving out each pair's first month."""
    changes = monthly_revenue_change(wh).where(F.col("previous_month_revenue").isNotNull())
    stats = changes.groupBy("store_name", "supplier_name").agg(
        F.try_divide(F.sum("monthly_revenue").cast("double"), F.count(F.lit(1)).cast("double"))
        .alias("avg_monthly_revenue"),
        F.stddev_samp(F.col("monthly_revenue").cast("double")).alias("revenue_std_dev"))
    return (stats.withColumn("volatility_percentage",
                             volatility_pct("revenue_std_dev", "avg_monthly_revenue"))
            .orderBy(F.col("volatility_percentage").desc_nulls_last()))


def revenue_rollup(wh: Warehouse) -> DataFrame:
    """Revenue and units rolled up year → store name → supplier name →
    category, with a grand total.  Facts are pre-aggregated to the detail
    grain (by keys) before the five-level rollup expands them."""
    detail = (_fact(wh, "year", "store_sk", "supplier_sk", "product_sk", "total_revenue", "quantity")
              .groupBy("year", "store_sk", "supplier_sk", "product_sk")
              .agg(F.sum("total_revenue").alias("_revenue"), F.sum("quantity").alias("_quantity")))
    named = _names(wh, detail).join(wh.dim_product.select("product_sk", "product_category"),
                                    "product_sk")
    return (named.rollup("year", "store_name", "supplier_name", "product_category")
            .agg(_money(F.sum("_revenue"), "total_revenue"),
                 F.sum("_quantity").cast("bigint").alias("total_quantity"))
            .orderBy(F.col("year").asc_nulls_first(), F.col("store_name").asc_nulls_first(),
                     F.col("supplier_name").asc_nulls_first(),
                     F.col("product_category").asc_nulls_first()))


def half_year_product_sales(wh: Warehouse) -> DataFrame:
    """Revenue, units, distinct orders and mean line value per product and
    half year; no yearly totals."""
    facts = (_with_dates(_fact(wh, "date_sk", "product_sk", "order_id", "total_revenue",
                               "quantity"), wh, "year", "month")
             .withColumn("half_year", half_year("month")))
    per_product = (facts.groupBy("year", "half_year", "product_sk").agg(
        _revenue_sum(), _quantity_sum(),
        F.count_distinct("order_id").alias("total_orders"),
        line_mean("total_revenue").alias("avg_order_value"))
        .join(wh.dim_product.select("product_sk", "product_id", "product_category"),
              "product_sk"))
    return (per_product.select("year", "half_year", "product_id", "product_category",
                               "total_revenue", "total_quantity", "total_orders",
                               "avg_order_value")
            .orderBy("year", "half_year", F.col("total_revenue").desc()))


def revenue_spikes(wh: Warehouse, k: int = 2) -> DataFrame:
    """Product-days whose revenue lies strictly more than ``k`` sample
    deviations from the product's mean daily revenue (selling days only,
    the tested day included).

    Per-product statistics are a window over the daily totals, which are at
    most one row per product and calendar day, so the busiest product's
    window stays small.  The spike test is exact (see ``spike_status``).
    """
    from pyspark.sql import Window

    daily = (_fact(wh, "date_sk", "product_sk", "total_revenue")
             .groupBy("product_sk", "date_sk").agg(_revenue_sum("daily_revenue")))
    per_product = Window.partitionBy("product_sk")
    cents = (F.col("daily_revenue") * 100).cast("decimal(38,0)")
    stats = daily.withColumns({
        "_cents": cents,
        "_n": F.count(F.lit(1)).over(per_product),
        "_sum": F.sum(cents).over(per_product),
        "_sum_sq": F.sum(cents * cents).over(per_product),
        "avg_daily_revenue": F.try_divide(
            F.sum("daily_revenue").over(per_product).cast("double"),
            F.count(F.lit(1)).over(per_product).cast("double")),
        "std_dev_revenue": F.stddev_samp(F.col("daily_revenue").cast("double")).over(per_product),
    })
    flagged = stats.withColumn("revenue_status",
                               spike_status("_n", "_cents", "_sum", "_sum_sq", k))
    return (flagged.where(F.col("revenue_status").isNotNull())
            .join(wh.dim_date.select("date_sk", "date"), "date_sk")
            .join(wh.dim_product.select("product_sk", "product_id", "product_category"),
                  "product_sk")
            .select("date", "product_id", "product_category", "daily_revenue",
                    "avg_daily_revenue", "std_dev_revenue", "revenue_status")
            .orderBy("date", "product_id"))


# --- product affinity -----------------------------------------------------

def _customer_baskets(wh: Warehouse) -> DataFrame:
    """Distinct (customer, product) pairs: a customer's whole history is one
    basket; repeats and quantities do not matter. Staged, as counting pairs
    reads them several times."""
    return stage(_fact(wh, "customer_sk", "product_sk").distinct(), "baskets")


def _named_pairs(wh: Warehouse, pairs: DataFrame) -> DataFrame:
    p = wh.dim_product
    first = p.select(F.col("product_sk").alias("product1_sk"),
                     F.col("product_id").alias("product1_id"),
                     F.col("product_category").alias("product1_category"))
    second = p.select(F.col("product_sk").alias("product2_sk"),
                      F.col("product_id").alias("product2_id"),
                      F.col("product_category").alias("product2_category"))
    return (pairs.join(first, "product1_sk").join(second, "product2_sk")
            .orderBy(F.col("co_purchase_count").desc(), "product1_sk", "product2_sk")
            .select("product1_id", "product1_category", "product2_id", "product2_category",
                    "co_purchase_count"))


def product_affinity(wh: Warehouse, k: int = 3) -> DataFrame:
    """The ``k`` product pairs bought by the most distinct customers.  Pairs
    are oriented by product key, which follows first arrival, so product1 is
    the product that sold first."""
    top = top_co_occurring(_customer_baskets(wh), "customer_sk", "product_sk", k,
                           "product1_sk", "product2_sk", "co_purchase_count")
    return _named_pairs(wh, top)


def approx_product_affinity(wh: Warehouse, k: int = 3, probe_items: int = 50) -> DataFrame:
    """The ``k`` product pairs bought by the most customers, for data where a
    full pair count is too costly.  Only pairs among the ``probe_items``
    most-bought products are counted unless a product outside them could
    still reach the top; then the pruned exact count decides.  The counts
    returned are exact either way."""
    top = top_co_occurring(_customer_baskets(wh), "customer_sk", "product_sk", k,
                           "product1_sk", "product2_sk", "co_purchase_count", probe_items)
    return _named_pairs(wh, top)


def product_pair_counts(wh: Warehouse) -> DataFrame:
    """Every pair of products sharing a customer, with the number of distinct
    customers who bought both; product1 is the smaller id in binary order."""
    baskets = (_customer_baskets(wh)
               .join(wh.dim_product.select("product_sk", "product_id"), "product_sk")
               .select("customer_sk", "product_id"))
    return co_occurrence(baskets, "customer_sk", "product_id", "product1_id", "product2_id",
                         "co_purchase_count")


# --- store by quarter -----------------------------------------------------

def store_quarterly_sales(wh: Warehouse) -> DataFrame:
    """The reusable store-by-quarter view: revenue, units, line count and mean
    line value per store key and calendar quarter."""
    facts = _with_dates(_fact(wh, "date_sk", "store_sk", "total_revenue", "quantity"), wh,
                        "year", "quarter")
    per_store = facts.groupBy("year", "quarter", "store_sk").agg(
        _revenue_sum(), _quantity_sum(), F.count(F.lit(1)).alias("total_orders"),
        line_mean("total_revenue").alias("avg_order_value"))
    return (per_store.join(wh.dim_store.select("store_sk", "store_name"), "store_sk")
            .select("year", "quarter", "store_sk", "store_name", "total_revenue",
                    "total_quantity", "total_orders", "avg_order_value"))


def register_store_quarterly_view(wh: Warehouse, name: str = "store_quarterly_sales") -> DataFrame:
    """Register the store-by-quarter view under ``name`` and return it."""
    view = store_quarterly_sales(wh)
    view.createOrReplaceTempView(name)
    return view


def store_quarterly_rank(wh: Warehouse) -> DataFrame:
    """Every store ranked by revenue within each year and quarter (no cut)."""
    ranked = rank_within(store_quarterly_sales(wh), ["year", "quarter"], "total_revenue",
                         ["store_name", "store_sk"], "store_rank")
    return (ranked.select("year", "quarter", "store_name", "total_revenue", "total_quantity",
                          "total_orders", "avg_order_value", "store_rank")
            .orderBy("year", "quarter", F.col("total_revenue").desc(), "store_rank"))


def store_quarterly_report(wh: Warehouse) -> DataFrame:
    """The store-by-quarter figures computed from the star tables, sorted."""
    return store_quarterly_sales(wh).orderBy("year", "quarter", F.col("total_revenue").desc(),
                                             "store_sk")


# --- customer cohorts -----------------------------------------------------

def customer_cohorts(wh: Warehouse) -> DataFrame:
    """Customers grouped by the month of their first purchase: for each later
    month, how many of them bought and what they spent.

    Facts are reduced to one row per customer and month first; the cohort is
    a window minimum over a customer's months (at most one row per calendar
    month), so no customer's history is gathered beyond that.
    """
    from pyspark.sql import Window

    month_index = F.col("year") * 12 + F.col("month") - 1
    monthly = (_with_dates(_fact(wh, "date_sk", "customer_sk", "total_revenue"), wh,
                           "year", "month")
               .groupBy("customer_sk", month_index.alias("_month"))
               .agg(F.sum("total_revenue").alias("_revenue")))
    with_cohort = monthly.withColumn(
        "_cohort", F.min("_month").over(Window.partitionBy("customer_sk")))
    cohorts = with_cohort.groupBy("_cohort", (F.col("_month") - F.col("_cohort")).alias(
        "months_since_first")).agg(
        F.count(F.lit(1)).alias("active_customers"),
        _money(F.sum("_revenue"), "revenue"))
    first_day = F.make_date((F.col("_cohort") / 12).cast("int"),
                            (F.col("_cohort") % 12 + 1).cast("int"), F.lit(1))
    return (cohorts.select(first_day.alias("cohort_month"),
                           F.col("months_since_first").cast("int").alias("months_since_first"),
                           "active_customers", "revenue")
            .orderBy("cohort_month", "months_since_first"))


# Every report with its default parameters, by name.
REPORTS = {
    "top_products_by_day_type": top_products_by_day_type,
    "sales_by_demographics": sales_by_demographics,
    "category_sales_by_occupation": category_sales_by_occupation,
    "quarterly_sales_by_gender_age": quarterly_sales_by_gender_age,
    "top_occupations_by_category": top_occupations_by_category,
    "monthly_sales_by_city_marital": monthly_sales_by_city_marital,
    "sales_by_stay_gender": sales_by_stay_gender,
    "top_cities_by_category": top_cities_by_category,
    "monthly_category_growth": monthly_category_growth,
    "day_type_sales_by_age": day_type_sales_by_age,
    "top_products_with_quantity": top_products_with_quantity,
    "quarterly_store_growth": quarterly_store_growth,
    "supplier_sales_by_store_product": supplier_sales_by_store_product,
    "seasonal_product_sales": seasonal_product_sales,
    "revenue_volatility": revenue_volatility,
    "product_affinity": product_affinity,
    "revenue_rollup": revenue_rollup,
    "half_year_product_sales": half_year_product_sales,
    "revenue_spikes": revenue_spikes,
    "store_quarterly_rank": store_quarterly_rank,
    "store_quarterly_report": store_quarterly_report,
    "store_quarterly_sales": store_quarterly_sales,
}
