"""Exact deduplication of texts with frequent texts settled before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.llm.frames import read_table
from orderstar.session import cut

# Frequent texts handled map-side, and counters kept to find them. Both bound
# what is broadcast; a text left out only takes the ordinary shuffle.
FREQUENT = 1_000
COUNTERS = 10_000


def text_digest(text: str) -> F.Column:
    """SHA-256 of the text with every run of ASCII white space replaced by one space."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     frequent: int = FREQUENT, counters: int = COUNTERS) -> DataFrame:
    """Which row stays for each distinct text.

    Returns one row per input row: ``doc_id``, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256``. Of equal texts the
    smallest id stays, null ids last; of rows with equal id and text exactly
    one stays. A null text counts as empty. Other columns are ignored.

    The text is read once, to take its digest. A Misra-Gries sketch over the
    digests names those that may be frequent; their exact counts and smallest
    ids, at most ``frequent`` rows, are broadcast, and rows with such a digest
    are settled where they lie. All other digests repeat in at most about
    rows / ``counters`` rows and are grouped by an ordinary shuffle.
    """
    rows = cut(docs.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("text_sha256"))
               .withColumn("row", F.monotonically_increasing_id()))
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    sketch = F.expr(f"approx_top_k(text_sha256, {int(frequent)}, {int(counters)})")
    suspects = (rows.agg(sketch.alias("top")).select(F.explode("top").alias("t"))
                .where("t.count > 1").select(F.col("t.item").alias("text_sha256")))
    winners = (rows.join(F.broadcast(suspects), "text_sha256")
               .groupBy("text_sha256").agg(F.min(first).alias("first"), F.count("*").alias("group_size")))
    marked = rows.join(F.broadcast(winners), "text_sha256", "left")
    same = Window.partitionBy("text_sha256")
    rest = (marked.where("group_size is null")
            .withColumns({"first": F.min(first).over(same), "group_size": F.count("*").over(same)}))
    return (marked.where("group_size is not null").unionByName(rest)
            .select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
