"""Order lines with an impossible amount, such as a price that lost its decimal point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions import expressions as X
from orderstar.operators.cleaning import SEQ
from orderstar.session import stored

# How many times higher or lower than usual a price may be.
PRICE_FACTOR = 10


def judge_amounts(clean: DataFrame) -> DataFrame:
    """Clean lines with ``usual_price``, the lower median of their item's prices, and ``reason``.

    ``reason`` is ``amount`` for a line total out of range, else ``price`` for a
    price far above or below the usual one, and null for plausible lines.
    ``clean`` is read twice, so it should be stored. The usual prices are stored
    too: their size is then known, and lines are not shuffled to meet a few items.
    """
    usual = stored(clean.groupBy("Item").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY UnitPrice)").alias("usual_price")))
    odd = (F.col("UnitPrice") > PRICE_FACTOR * F.col("usual_price")) | (F.col("UnitPrice") < F.col("usual_price") / PRICE_FACTOR)
    reason = F.when(X.amount_out_of_range("LineTotal"), "amount").when((F.col("usual_price") > 0) & odd, "price")
    return clean.join(usual, "Item").withColumn("reason", reason)


def implausible_lines(judged: DataFrame) -> DataFrame:
    """The lines to look at, with what is wrong with them."""
    return judged.where("reason is not null").select(SEQ, "reason", "Item", "UnitPrice", "usual_price", "LineTotal")
