"""From raw documents to packed training sequences.

Toxic documents go, similar lines and near-duplicate documents are kept once,
the sources are mixed to their target shares, and the result is packed into
sequences of tokens. Each stage takes all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderstar.llm import line_dedup, mixing, packing, simhash, toxicity
from orderstar.llm.frames import read_table
from orderstar.session import stored, temporary_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not predicted to be toxic, by a classifier fitted on these documents and the labels table."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def keep_lines_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that are kept elsewhere; a document left without any line goes."""
    return line_dedup.drop_duplicate_lines(docs)


def keep_near_duplicates_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often, and as much of them, as their source's target share takes."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of a document in sequences of 2048 tokens."""
    return packing.pack(docs, packing.read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", keep_lines_once),
    ("simhash", keep_near_duplicates_once),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with temporary_tables(spark):
            docs = stored(stage(spark, docs, sf_dir), outlives=True)
    return docs
