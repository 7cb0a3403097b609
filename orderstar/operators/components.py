"""Connected components of links between 64-bit ids, found by distributed union-find."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.session import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root): one row per linked id; ``root`` is one id of its component, the same for all members.

    ``edges`` has two bigint columns; nulls and self links are ignored, order
    and repeats do not matter.

    Every round hooks each id to its smallest neighbour in a reshuffled order
    and contracts the links to the hooks, so the links left shrink by a
    constant factor per round. All steps are aggregates with map-side combine
    and equi-joins, so a hub with very many links is split like any skewed join.
    """
    a, b = edges.columns
    left = cut(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    rng, hooks = random.Random(11), []
    while not left.isEmpty():
        shuffle = F.lit(rng.getrandbits(63))
        both = left.union(left.select("b", "a"))
        hook = cut(both.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(shuffle)).alias("m")).select(
            F.col("a").alias("node"),
            F.least("m", F.col("a").bitwiseXOR(shuffle)).bitwiseXOR(shuffle).alias("root")))
        hooks.append(hook)
        left = cut(left.join(hook.toDF("a", "ra"), "a").join(hook.toDF("b", "rb"), "b")
                   .where("ra <> rb").select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
                   .distinct())
    if not hooks:
        return left.toDF("node", "root")
    roots = hooks.pop()
    while hooks:
        roots = (hooks.pop().withColumnRenamed("root", "via")
                 .join(roots.toDF("via", "root"), "via", "left")
                 .select("node", F.coalesce("root", "via").alias("root")))
    return roots
