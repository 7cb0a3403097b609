"""Documents made up for the tests: nulls, empty and very long texts, repeated rows and clashing column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, row bigint, size string, key string, "
          "kept string, score string, `first.name` string")
PLAIN = "The harbour office opens at nine and the ferry leaves for the northern islands soon after that."


def odd_documents(spark: SparkSession) -> DataFrame:
    long = " ".join(f"word{i % 9973} and more" for i in range(120_000))
    texts = [(1, PLAIN), (1, PLAIN), (2, PLAIN), (2, "Another text\nwith two lines"), (None, PLAIN), (None, None),
             (3, None), (4, ""), (5, " \t\r\n "), (6, long), (7, "é" * 5_000), (8, "!?"), (9, "a"), (10, " " * 50_000),
             (11, "\0 odd   signs \U0001F600 <|endoftext|>")]
    rows = [(i, t, None if n % 3 else "en", None if n % 4 else "web", None, n, "x", "x", "x", "x", "x")
            for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)


def components(nodes, linked) -> dict:
    """Smallest reachable node of every node; ``linked`` tells whether two nodes are linked."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    nodes = sorted(root)
    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b) and find(a) != find(b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}
