"""Documents drawn so that they resemble a target corpus, by importance weights over hashed word runs."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.frames import read_table
from orderstar.llm.textbytes import chunks, words
from orderstar.operators.keys import assign_keys
from orderstar.session import stored

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42

# Documents whose bucket counts are held side by side.
_ROWS = 256
_WORD = np.array([chr(b).isdigit() or "a" <= chr(b) <= "z" or b >= 128 for b in range(128)] + [True] * 128)


def _crc_table() -> np.ndarray:
    """What one byte does to a CRC-32 register."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _carried_on(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 values carried on over one span each; the spans come longest first."""
    state = ~crc
    for i in range(int(lengths[0]) if len(lengths) else 0):
        left = int(np.searchsorted(-lengths, -i))
        if left < 8:  # a few very long words
            for j in range(left):
                rest = data[starts[j] + i:starts[j] + lengths[j]].tobytes()
                state[j] = ~np.uint32(zlib.crc32(rest, int(~state[j])))
            break
        now = state[:left]
        state[:left] = _CRC[(now ^ data[starts[:left] + i]) & np.uint32(255)] ^ now >> np.uint32(8)
    return ~state


def run_buckets(texts: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all runs of one to three consecutive words.

    Yields, for stretches of whole texts, the number of the first text, how
    many there are, words per text, and text and bucket of every run.
    """
    for first, data, at in chunks([t.lower() for t in texts]):
        starts, ends = words(data, _WORD)
        owner = np.searchsorted(at, starts, side="right") - 1
        order = np.argsort(starts - ends, kind="stable")
        spans = starts[order], (ends - starts)[order]
        crc, owners, buckets = np.zeros(len(starts), np.uint32), [], []
        for run in range(LONGEST_RUN):
            if run:  # the run that ended one word earlier, and a space
                before = ~np.concatenate((crc[:1], crc[:-1]))
                crc = ~(_CRC[(before ^ np.uint32(32)) & np.uint32(255)] ^ before >> np.uint32(8))
            grown = np.empty_like(crc)
            grown[order] = _carried_on(crc[order], data, *spans)
            crc = grown
            whole = np.flatnonzero(owner[run:] == owner[:len(owner) - run]) + run
            owners.append(owner[whole])
            buckets.append(crc[whole] % np.uint32(BUCKETS))
        yield first, len(at) - 1, np.bincount(owner, minlength=len(at) - 1), np.concatenate(owners), np.concatenate(buckets)


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for b in batches:
        for *_, buckets in run_buckets(_texts(b.column(0))):
            total += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many word runs of all texts fall in each of the 10,000 buckets."""
    rows = (docs.select(F.col(text).cast("string")).mapInArrow(_count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n")).collect())
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which a run in a bucket speaks for the target, from smoothed log ratios."""
    total, wanted = float(own.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * total / ((s + 1.0) * wanted)))
                     for s, t in zip(own.tolist(), target.tolist())], np.int64)


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Plane j holds bit j of every value; the buckets of the last axis are packed into 64-bit words."""
    padded = np.zeros((*values.shape[:-1], -(-values.shape[-1] // 64) * 64), values.dtype)
    padded[..., :values.shape[-1]] = values
    return np.stack([np.packbits((padded >> j & 1).astype(bool), axis=-1).view(np.uint64) for j in range(bits)])


def plane_sums(counts: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Sum of count x gain for every row of ``counts``.

    ``gains`` are the planes of whole numbers in two's complement, so the last
    one counts as negative. Bits that a count plane and a gain plane have in
    common are counted, and each such number stands for a power of two.
    """
    out = np.zeros(len(counts), np.int64)
    for i in range(int(counts.max(initial=0)).bit_length()):
        rows = np.flatnonzero((counts >> i).any(axis=1))
        plane = bit_planes(counts[rows] >> i, 1)[0]
        for j, gain in enumerate(gains):
            common = np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64) << (i + j)
            out[rows] += -common if j == len(gains) - 1 else common
    return out


def _weigh(gains: np.ndarray):
    planes = bit_planes(gains, int(np.abs(gains).max(initial=0)).bit_length() + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n_words, n_runs, weights = (np.zeros(b.num_rows, np.int64) for _ in range(3))
            for first, n, per_text, owner, bucket in run_buckets(_texts(b.column(1))):
                n_words[first:first + n] = per_text
                n_runs[first:first + n] = np.bincount(owner, minlength=n)
                order = np.argsort(owner, kind="stable")
                owner, bucket = owner[order], bucket[order]
                for i in range(0, n, _ROWS):
                    own = slice(*np.searchsorted(owner, (i, i + _ROWS)))
                    rows = min(_ROWS, n - i)
                    counts = np.bincount((owner[own] - i) * BUCKETS + bucket[own], minlength=rows * BUCKETS)
                    weights[first + i:first + i + rows] = plane_sums(counts.reshape(rows, BUCKETS), planes)
            yield pa.record_batch([b.column(0), *map(pa.array, (n_words, n_runs, weights))],
                                  names=["id", "n_words", "n_features", "weight"])
    return run


def importance_weights(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       target_text: str = "text") -> DataFrame:
    """How much more every text of ``docs`` looks like ``target`` than like ``docs`` as a whole.

    Words are runs of digits, letters and non-ASCII characters, with A to Z
    lower-cased. All runs of one to three words, repeats counted, are hashed
    into 10,000 buckets; ``weight`` is the sum of their buckets' gains in
    thousandths. Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_features`` and ``weight``. Null and wordless texts have zeros. Other
    columns are ignored. Only the 10,000 bucket counts reach the driver.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    return (docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
            .mapInArrow(_weigh(gains), "id long, n_words long, n_features long, weight long")
            .withColumnRenamed("id", "doc_id"))


def draw_by_weight(weighed: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``weighed`` with ``score`` and ``rank``: documents drawn without replacement by their weights.

    Each weight gets noise from a hash of the document's id, such that the
    highest scores are a draw in proportion to exp(weight / 1000). Of the
    documents with ``least_words`` words or more, ``percent`` in a hundred are
    drawn and ranked from 1, ties by smaller id, null ids last; all others have
    a null rank. Reruns give the same draw.
    """
    place = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((place.cast("double") + 0.5) / F.lit(4294967296.0))))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise))
    able = scored.where(F.col("n_words") >= least_words)
    most = percent * able.count() // 100
    ranked = (assign_keys(able.withColumns({"_low": -F.col("score"), "_none": F.col("doc_id").isNull()}),
                          ["_low", "_none", "doc_id"], "rank").drop("_low", "_none")
              .withColumn("rank", F.when(F.col("rank") <= most, F.col("rank"))))
    return ranked.unionByName(scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))


def document_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A twentieth of all documents, drawn so that they resemble the benchmark texts."""
    weighed = importance_weights(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return draw_by_weight(weighed).select("doc_id", "n_features", "weight", "score", "rank")
