"""Business reports over the star tables and the clean order lines.

Money is summed exactly: every LineTotal is whole cents, so the sum is taken in
decimal and only the final value is cast back to double. Partial aggregates run
before each shuffle, so a hot product or customer is pre-summed on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions import expressions as X
from orderstar.operators.cleaning import LINE_KEY, SEQ
from orderstar.operators.dimensions import CUSTOMER_COLUMNS


def _revenue(name: str = "revenue"):
    return X.cents_sum("LineTotal").alias(name)


def star_join(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact rows with year and month from the date and product name from the product."""
    return (fact.join(dim_date.select("date_key", "year", "month"), "date_key", "inner")
                .join(dim_product.select("product_key", "product_name"), "product_key", "inner")
                .select(*LINE_KEY, "year", "month", "product_name", "LineTotal"))


def monthly_revenue(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue including tax per calendar month with sales, oldest first."""
    return (fact.join(dim_date.select("date_key", "year", "month"), "date_key", "inner")
                .groupBy("year", "month").agg(_revenue())
                .orderBy("year", "month"))


def top_products(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with the highest revenue, with units sold.

    Sizes of one name merge. Ties go to the smaller name and null revenue sorts
    last, so the result is repeatable; planned as a distributed top-k.
    """
    return (fact.join(dim_product.select("product_key", "product_name"), "product_key", "inner")
                .groupBy("product_name")
                .agg(_revenue(), F.sum("Quantity").alias("units_sold"))
                .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("product_name"))
                .limit(k))


def revenue_trend(monthly: DataFrame) -> DataFrame:
    """The labelled monthly series (``2024-03``, revenue) in month order."""
    return (monthly.select(X.month_label("year", "month").alias("label"), "revenue", "year", "month")
                   .orderBy("year", "month").select("label", "revenue"))


def grouped_sum(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue and units by product name and month over the star."""
    return (fact.join(dim_date.select("date_key", "year", "month"), "date_key", "inner")
                .join(dim_product.select("product_key", "product_name"), "product_key", "inner")
                .groupBy("product_name", "year", "month")
                .agg(_revenue(), F.sum("Quantity").alias("units")))


def top_customers(fact: DataFrame, dim_customer: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue, ties by smaller key, ranked 1..k.

    The top-k runs on the aggregated keys before the names are attached, so the
    customer dimension is joined to at most ``k`` rows.
    """
    best = (fact.groupBy("customer_key").agg(_revenue())
                .orderBy(F.desc_nulls_last("revenue"), F.asc("customer_key"))
                .limit(k))
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("revenue"), F.asc("customer_key"))).cast("int"))
    return (ranked.join(dim_customer, "customer_key", "left")
                  .select("rank", "customer_key", *CUSTOMER_COLUMNS, "revenue")
                  .orderBy("rank"))


def revenue_by_quarter(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, units and lines per calendar quarter, in time order."""
    return (fact.join(dim_date.select("date_key", "year", "quarter"), "date_key", "inner")
                .groupBy("year", "quarter")
                .agg(_revenue(), F.sum("Quantity").alias("units"), F.count(F.lit(1)).alias("lines"))
                .orderBy("year", "quarter"))


def revenue_by_weekday(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue and lines per weekday name."""
    return (fact.join(dim_date.select("date_key", "day_of_week"), "date_key", "inner")
                .groupBy("day_of_week")
                .agg(_revenue(), F.count(F.lit(1)).alias("lines")))


def units_by_size(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units and revenue per product name and size; a null size is its own group."""
    return (fact.join(dim_product.select("product_key", "product_name", "size"), "product_key", "inner")
                .groupBy("product_name", "size")
                .agg(F.sum("Quantity").alias("units"), _revenue()))


def customer_summary(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per customer with sales: orders, lines, revenue, first and last order time."""
    return (fact.join(dim_date.select("date_key", "OrderDate"), "date_key", "inner")
                .groupBy("customer_key")
                .agg(F.count_distinct("SalesOrderNumber").alias("orders"),
                     F.count(F.lit(1)).alias("lines"), _revenue(),
                     F.min("OrderDate").alias("first_order"), F.max("OrderDate").alias("last_order")))


def order_summary(clean: DataFrame) -> DataFrame:
    """Per sales order: lines, units, revenue, first and last order time, customers.

    Customers are counted as distinct (name, email) pairs with null emails equal;
    the pair is hashed into one struct so a null email still counts.
    """
    pair = F.struct(*CUSTOMER_COLUMNS)
    return (clean.groupBy("SalesOrderNumber")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("units"), _revenue(),
                      F.min("OrderDate").alias("first_order"), F.max("OrderDate").alias("last_order"),
                      F.count_distinct(pair).alias("customers")))


def revenue_rolling_3_months(monthly: DataFrame) -> DataFrame:
    """Monthly revenue with the sum over the month and the two calendar months before.

    Absent months count as nothing: the frame is a range over a month index, so a
    gap shortens the window rather than reaching further back. The series has one
    row per month, so the single ordered window stays small.
    """
    idx = F.col("year") * 12 + F.col("month")
    w = Window.orderBy("_m").rangeBetween(-2, 0)
    rolling = F.sum(F.col("revenue").cast("decimal(38,2)")).over(w).cast("double")
    return (monthly.withColumn("_m", idx)
                   .withColumn("rolling_3", rolling)
                   .orderBy("year", "month")
                   .select("year", "month", "revenue", "rolling_3"))


def return_lines(clean: DataFrame) -> DataFrame:
    """Per month: count and value of clean lines with zero or negative quantity."""
    return (clean.filter(F.col("Quantity") <= 0)
                 .groupBy(F.year("OrderDate").alias("year"), F.month("OrderDate").alias("month"))
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.count_if(F.col("Quantity") == 0).cast("bigint").alias("zero_lines"),
                      F.sum("Quantity").alias("units"), _revenue("value")))


def monthly_active_customers(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Distinct and new customers per month.

    A customer is new in the month of its earliest order. Both counts come from
    one (customer, month) aggregate, so no per-month set is held anywhere.
    """
    per_customer_month = (fact.join(dim_date.select("date_key", "OrderDate", "year", "month"), "date_key")
                              .groupBy("customer_key", "year", "month")
                              .agg(F.min("OrderDate").alias("first_in_month")))
    first = F.min("first_in_month").over(Window.partitionBy("customer_key"))
    return (per_customer_month.withColumn("is_new", F.col("first_in_month") == first)
                              .groupBy("year", "month")
                              .agg(F.count(F.lit(1)).alias("customers"),
                                   F.count_if("is_new").cast("bigint").alias("new_customers")))


def customer_cohorts(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in each later month.

    ``share`` is their part of the cohort. The fact is reduced to one row per
    customer and month before anything else is compared.
    """
    active = (fact.join(dim_date.select("date_key", "year", "month"), "date_key")
                  .select("customer_key", (F.col("year") * 12 + F.col("month") - 1).alias("_m")).distinct())
    cells = (active.withColumn("_cohort", F.min("_m").over(Window.partitionBy("customer_key")))
                   .groupBy("_cohort", (F.col("_m") - F.col("_cohort")).cast("int").alias("months_later"))
                   .agg(F.count(F.lit(1)).alias("customers")))
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("_cohort"))
    return cells.select(F.floor(F.col("_cohort") / 12).cast("int").alias("cohort_year"),
                        (F.col("_cohort") % 12 + 1).cast("int").alias("cohort_month"),
                        "months_later", "customers", (F.col("customers") / size).alias("share"))


def customer_email_conflicts(clean: DataFrame) -> DataFrame:
    """Names seen with two or more distinct emails (a null email is one value)."""
    per_pair = clean.groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("lines"),
                                                   F.min(SEQ).alias("first_seq"))
    return (per_pair.groupBy("CustomerName")
                    .agg(F.count(F.lit(1)).alias("emails"), F.sum("lines").alias("lines"),
                         F.min("first_seq").alias("first_seq"))
                    .filter(F.col("emails") >= 2))


def duplicate_line_versions(typed: DataFrame) -> DataFrame:
    """Line keys delivered more than once, and whether any copy differs from the first.

    ``typed`` holds raw lines after null tokens and typing, with ``run_id``. A
    later copy differs from the kept one exactly when the copies of the key are
    not all equal, so ``changed`` compares the smallest and largest value tuple
    of the key (nulls equal). Everything is one partially aggregated pass, so a
    key repeated very often is pre-reduced on every map task.
    """
    values = F.struct("OrderDate", "CustomerName", "EmailAddress", "Item", "Quantity", "UnitPrice",
                      "TaxAmount")
    return (typed.groupBy(*LINE_KEY)
                 .agg(F.count(F.lit(1)).alias("copies"), F.min(SEQ).alias("kept_seq"),
                      F.max(SEQ).alias("last_seq"), F.count_distinct("run_id").alias("runs"),
                      (~F.min(values).eqNullSafe(F.max(values))).alias("changed"))
                 .filter(F.col("copies") >= 2))


def round_sum(clean: DataFrame) -> DataFrame:
    """Total revenue of clean lines in exact cents, with line counts."""
    return clean.agg(_revenue(), F.count(F.lit(1)).alias("lines"),
                     F.count("LineTotal").alias("priced_lines"))


def approx_distinct_customers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (relative error ``rsd``).

    The pair is hashed as a struct, so a null email is a value of its own.
    """
    return (clean.groupBy(F.year("OrderDate").alias("year"), F.month("OrderDate").alias("month"))
                 .agg(F.approx_count_distinct(F.struct(*CUSTOMER_COLUMNS), rsd).alias("customers")))


def approx_line_total_quantiles(clean: DataFrame, probs=(0.5, 0.9, 0.99),
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of LineTotal from mergeable per-task summaries.

    The rank error is at most N/accuracy; each value is one of the data's own.
    """
    row = clean.agg(F.percentile_approx("LineTotal", list(probs), accuracy).alias("v"))
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(float(p)).alias("p"), F.col("v")[i].cast("double").alias("value"))
        for i, p in enumerate(probs)])))


def approx_top_items(clean: DataFrame, support: float = 0.01) -> DataFrame:
    """Items carrying at least ``support`` of the clean lines, with their line counts.

    Counting per item is a partially aggregated shuffle whose size is bounded by
    the distinct items of each task, so the exact count costs no more than a
    sketch would and meets any error bound. The total line count is a scalar
    subquery evaluated once.
    """
    total = clean.select(F.count(F.lit(1))).scalar()
    return (clean.groupBy("Item").agg(F.count(F.lit(1)).alias("est_lines"))
                 .filter(F.col("est_lines") >= F.lit(support) * total))
