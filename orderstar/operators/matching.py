"""What belongs together: rows of one customer, and products of one basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions import expressions as X
from orderstar.operators.components import connected_components
from orderstar.operators.dimensions import CUSTOMER_COLUMNS
from orderstar.session import stored

# Products of an order that one task compares with each other; a larger order is shared out.
BASKET_PART = 500


def customer_match_groups(dim_customer: DataFrame) -> DataFrame:
    """Customer rows that share a name or an email, directly or through others.

    Names and emails are compared in lower case and without outer white space;
    null and empty ones link nothing. One row per customer row: ``group_key``
    is the lowest ``customer_key`` of its group, ``members`` the group's size.

    All rows with one name or email are linked to the lowest key among them, so
    links grow with the rows and never with the pairs.
    """
    rows = stored(dim_customer.select("customer_key", *[F.lower(X.strip_whitespace(c)).alias(c) for c in CUSTOMER_COLUMNS]))
    links = None
    for column in CUSTOMER_COLUMNS:
        named = rows.where(F.col(column) != "").select("customer_key", column)
        found = named.join(named.groupBy(column).agg(F.min("customer_key").alias("lowest")), column).select("customer_key", "lowest")
        links = found if links is None else links.union(found)
    roots = connected_components(links).withColumnRenamed("node", "customer_key")
    grouped = rows.select("customer_key").join(roots, "customer_key", "left").withColumn("root", F.coalesce("root", "customer_key"))
    groups = grouped.groupBy("root").agg(F.min("customer_key").alias("group_key"), F.count("*").alias("members"))
    return grouped.join(groups, "root").select("customer_key", "group_key", "members")


def products_bought_together(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Pairs of product names bought in one order, and how much more often than chance would have it.

    Only lines with a positive quantity and an order number count, and a name
    counts once per order. ``orders`` is the number of orders with both names;
    ``lift`` compares it with what independent purchases would give. Each pair
    appears once, the lower name first.

    An order with very many products is shared out over tasks: each part of its
    products meets all of them. Pairs are counted where they arise, before the shuffle.
    """
    bought = fact.where((F.col("Quantity") > 0) & F.col("SalesOrderNumber").isNotNull()).select("SalesOrderNumber", "product_key")
    baskets = stored(bought.join(dim_product.select("product_key", "product_name"), "product_key")
                     .select(F.col("SalesOrderNumber").alias("order"), F.col("product_name").alias("name")).distinct())
    parts = (baskets.groupBy("order").agg(F.count("*").alias("n")).where("n > 1")
             .select("order", F.ceil(F.col("n") / BASKET_PART).cast("int").alias("parts")))
    several = stored(baskets.join(parts, "order"))
    first = several.select("order", F.pmod(F.hash("name"), "parts").alias("part"), F.col("name").alias("product_a"))
    second = several.select("order", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("name").alias("product_b"))
    pairs = (first.join(second, ["order", "part"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders")))
    sold = baskets.groupBy("name").agg(F.count("*").alias("n"))
    total = baskets.select("order").distinct().count()
    expected = F.col("n_a").cast("double") * F.col("n_b")
    return (pairs.join(sold.toDF("product_a", "n_a"), "product_a").join(sold.toDF("product_b", "n_b"), "product_b")
            .select("product_a", "product_b", "orders", (F.col("orders").cast("double") * total / expected).alias("lift")))
