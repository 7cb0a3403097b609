"""Mixing of text sources to target shares, by fixed-length blocks of words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.llm.frames import read_table
from orderstar.session import cut, stored

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0
BLOCK_WORDS = 1024
SHARD_BLOCKS = 4096
SEED = 20_240

# Documents whose offsets are summed in one window group.
_GROUP_ROWS = 5_000
_SPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class SourcePlan:
    """What the mix takes from one source; lengths in words."""

    source: str | None
    size: int
    target: float
    block: int    # words in a block; the last one may be shorter
    blocks: int
    slots: int    # blocks drawn, repeats counted
    last: int     # words used of the last one drawn
    base: int     # number of its first block among all sources' blocks


def target_sizes(sizes: Sequence[int], weights: Sequence[float], total: float, repeats: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``repeats`` times its size; the excess is reshared by weight."""
    targets, free, left = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s], total
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] >= repeats * sizes[i]]
        for i in full or free:
            targets[i] = repeats * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free = [i for i in free if i not in full]
    return targets


def plan_sources(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE,
                 repeats: float = MAX_REPEATS, block_words: int = BLOCK_WORDS) -> list[SourcePlan]:
    """The plan of every source, ordered by code point with null last; ``weights`` repeat along that order."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    own = [sizes[s] for s in names]
    targets = target_sizes(own, [weights[i % len(weights)] for i in range(len(names))], share * sum(own), repeats)
    plans, base = [], 0
    for name, size, target in zip(names, own, targets):
        block = -(-size // -(-size // block_words)) if size else 1
        blocks = -(-size // block)
        passes, rest = divmod(round(target), size) if size else (0, 0)
        full, last = divmod(rest, block)
        plans.append(SourcePlan(name, size, target, block, blocks, passes * blocks + full + (last > 0),
                                last or block, base))
        base += blocks
    return plans


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Pseudorandom permutation of 0..n-1 at ``index``: a Feistel network that walks on until it is inside."""
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    low, out = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        x = out[todo]
        for r in range(4):
            a, b = x >> half, x & low
            mixed = (b + np.uint64((key * 4 + r + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            x = b << half | (a ^ (mixed >> np.uint64(33))) & low
        out[todo] = x
        todo = todo[x >= n]
    return out.astype(np.int64)


def draw_counts(rng: np.random.Generator, count: np.ndarray, take: int) -> np.ndarray:
    """How many of each source are among ``take`` items drawn without replacement, ``count`` being there of each.

    Every item is first taken or left on its own, with the chance that gives
    ``take`` on average. The surplus is then drawn from the items taken, or the
    shortfall from those left, in the same way. All sets of ``take`` items stay
    equally likely, however many items there are.
    """
    if not take:
        return np.zeros_like(count)
    drawn = rng.binomial(count, take / int(count.sum()))
    over = int(drawn.sum()) - take
    return drawn - draw_counts(rng, drawn, over) if over > 0 else drawn + draw_counts(rng, count - drawn, -over)


def shard_counts(slots: Sequence[int], shard: int, shard_blocks: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks each source gives to one output shard, and gave to all shards before it.

    The counts are multinomial draws given the sources' totals. They come from
    halving the range of shards again and again, each half drawn with a seed
    of its own, so that any shard finds its counts alone and reruns agree.
    """
    count, before = np.array(slots, np.int64), np.zeros(len(slots), np.int64)
    lo, hi = 0, -(-int(count.sum()) // shard_blocks)
    while hi - lo > 1:
        mid = (lo + hi) // 2
        left = draw_counts(np.random.default_rng([seed, lo, hi]), count, (mid - lo) * shard_blocks)
        if shard < mid:
            count, hi = left, mid
        else:
            count, before, lo = count - left, before + left, mid
    return count, before


def _drawn_blocks(plans: list[SourcePlan], shard_blocks: int, seed: int):
    slots = [p.slots for p in plans]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (int(s) for b in batches for s in b["id"]):
            parts = []
            for number, (plan, n, start) in enumerate(zip(plans, *shard_counts(slots, shard, shard_blocks, seed))):
                if n:
                    slot = np.arange(start, start + n)
                    turn, index = np.divmod(slot, plan.blocks)
                    at = np.empty(n, np.int64)
                    for t in np.unique(turn):
                        at[turn == t] = permuted(index[turn == t], plan.blocks, seed + number * 8 + int(t))
                    words = np.where(slot == plan.slots - 1, plan.last, plan.block)
                    parts.append(pd.DataFrame({"block": plan.base + at, "turn": turn, "words": words}))
            drawn = pd.concat(parts).assign(shard=shard)
            drawn["place"] = np.random.default_rng([seed, shard]).permutation(len(drawn))
            yield drawn
    return run


def word_count(text: str) -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(f"[^{_SPACE}]+")), F.lit(0)).cast("long")


def mix_plan(rows: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = TOTAL_SHARE,
             repeats: float = MAX_REPEATS, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS,
             seed: int = SEED) -> DataFrame:
    """Which words of which row the mix takes, and where they go.

    ``rows`` has ``row`` (unique), ``doc_id``, ``source`` and ``size``; it is
    read several times. Every source is one stream of words in a fixed order of
    its documents, cut into equal blocks. Returns one row per piece of a
    document and block drawn: the columns of ``rows``, ``source_size``,
    ``target``, the piece's words ``start`` to ``stop``, ``turn`` (0 for the
    first time a source is gone through) and ``shard`` and ``place`` of the
    block in the output. Pieces not drawn, and empty documents, have a null
    ``shard`` and stop = start.

    One number per source reaches the driver; sources are few, as each has a
    weight of its own. Offsets are summed in groups of a few thousand rows, so
    a source with most rows is spread like any other.
    """
    spark = rows.sparkSession
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    plans = plan_sources({r["source"]: r["size"] for r in found}, weights, share, repeats, block_words)
    if not plans:
        plans = plan_sources({None: 0})
    groups = max(1, sum(r["n"] for r in found) // _GROUP_ROWS)
    table = spark.createDataFrame(pa.table({
        "source": pa.array([p.source for p in plans], pa.string()),
        "source_size": pa.array([p.size for p in plans], pa.int64()),
        "target": pa.array([p.target for p in plans], pa.float64()),
        "length": pa.array([p.block for p in plans], pa.int64()),
        "base": pa.array([p.base for p in plans], pa.int64())}))

    grouped = rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (grouped.groupBy("source", "part").agg(F.sum("size").alias("total"))
               .select("source", "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("source", "part").orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = grouped.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("g")
    for other in (offsets.alias("o"), F.broadcast(table).alias("o")):
        on = F.expr("g.source <=> o.source" + (" and g.part = o.part" if "part" in other.columns else ""))
        placed = placed.join(other, on).select("g.*", *[f"o.{c}" for c in other.columns if c not in ("source", "part")]).alias("g")
    first = F.col("offset") + F.col("within")
    pieces = (placed.withColumn("first", first)
              .withColumn("k", F.explode(F.expr("sequence(first div length, greatest(first, first + size - 1) div length)")))
              .withColumn("skip", F.greatest("first", F.col("k") * F.col("length")) - F.col("k") * F.col("length"))
              .withColumn("start", F.greatest(F.lit(0), F.col("k") * F.col("length") - F.col("first")))
              .withColumn("block", F.when(F.col("size") > 0, F.col("base") + F.col("k"))))
    shards = -(-sum(p.slots for p in plans) // shard_blocks)
    drawn = spark.range(shards).repartition(max(1, min(shards, 10_000)), "id").mapInPandas(
        _drawn_blocks(plans, shard_blocks, seed), "block long, turn long, words long, shard long, place long")
    stop = F.least("size", F.col("start") + F.col("length") - F.col("skip"), F.col("start") + F.col("words") - F.col("skip"))
    return (pieces.join(drawn.hint("merge"), "block", "left")  # its size is not known before it is made
            .withColumn("stop", F.greatest("start", F.when(F.col("shard").isNull(), F.col("start")).otherwise(stop)))
            .select(*rows.columns, "source_size", "target", "start", "stop", "turn", "shard", "place"))


def mixed_sizes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """How much of every document the mix takes.

    One row per input row: ``doc_id``, ``source``, ``size`` in words (null text:
    0), ``source_size``, ``target`` of its source and ``taken``, repeats
    counted. Null sources form a source of their own, ordered last. ``options``
    are those of :func:`mix_plan`. Other columns are ignored.
    """
    rows = cut(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
                           word_count(text).alias("size")).withColumn("row", F.monotonically_increasing_id()))
    return (mix_plan(rows, **options).groupBy("row", "doc_id", "source", "size", "source_size", "target")
            .agg(F.sum(F.col("stop") - F.col("start")).alias("taken")).drop("row"))


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``.

    A document appears once for every time the mix goes through it, cut to the
    words taken; one that is not drawn, or has no words, does not appear.
    ``n_chars``, if present, is set anew. White space between the words stays.
    """
    kept = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"),
                              word_count(text).alias("size")))
    rows = kept.select("row", F.col(f"doc.{doc_id}").alias("doc_id"),
                       F.col(f"doc.{source}").cast("string").alias("source"), "size")
    spans = (mix_plan(rows, **options).where("stop > start").groupBy("row", "turn")
             .agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"),
                  F.sum(F.col("stop") - F.col("start")).alias("taken")))
    whole = F.col(f"doc.{text}")
    words = F.split(F.regexp_replace(whole, f"^[{_SPACE}]+", ""), f"(?<=[{_SPACE}])(?=[^{_SPACE}])")
    joined = F.array_join(F.flatten(F.transform("spans", lambda s: F.slice(words, s["start"] + 1, s["stop"] - s["start"]))), "")
    mixed = kept.join(spans, "row").withColumn("mixed", F.when(F.col("taken") == F.col("size"), whole).otherwise(joined))
    new = {text: F.col("mixed"), "n_chars": F.char_length("mixed").cast("long")}
    return mixed.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def mixed_document_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents by source."""
    return mixed_sizes(read_table(spark, tables_dir, "documents"))
