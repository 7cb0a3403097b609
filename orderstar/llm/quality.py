"""Text quality by attention-based multiple-instance learning over passages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.frames import read_table
from orderstar.llm.labelled import bounded, fold
from orderstar.llm.textbytes import chunks, mixed, word_hashes, words
from orderstar.session import cut

# Labelled documents of each class read for fitting.
LABELLED_PER_CLASS = 4_000
PASSAGE_WORDS = 128

_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\n", ".", ",", "!", "?", "|", ":;",
          "'\"", "()[]{}", "<>/\\", "@#$%&*+=~^_`", "-"]
_WORD = np.array([b not in (9, 10, 11, 12, 13, 32) for b in range(256)])


def passages(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Encoded passages of whole texts: (index of the first text, one row per passage, passages per text).

    A passage is up to 128 words. It is described by the share of each kind of
    character, the length of its words, how many of them start with a capital,
    and how much of it the text has said before. A text without words is one
    passage of zeros.
    """
    for first, data, at in chunks([(t or "").encode() for t in texts]):
        starts, ends = words(data, _WORD)
        owner = np.searchsorted(at, starts, side="right") - 1
        counts = np.bincount(owner, minlength=len(at) - 1)
        number = np.arange(len(owner)) - np.repeat(np.concatenate(([0], np.cumsum(counts)[:-1])), counts)
        bags = np.maximum(1, -(-counts // PASSAGE_WORDS))
        base = np.concatenate(([0], np.cumsum(bags)[:-1]))
        home = base[owner] + number // PASSAGE_WORDS
        n = int(bags.sum())
        size = np.maximum(1, np.bincount(home, minlength=n))
        heads = np.flatnonzero(np.diff(home, prepend=-1))
        x = np.zeros((n, len(_KINDS) + 7))
        if len(heads):
            filled, begins = home[heads], starts[heads]
            long = np.add.reduceat(ends - starts, heads) + size[filled]
            for i, kind in enumerate(_KINDS):
                member = np.zeros(256, np.int32)
                member[list(kind.encode())] = 1
                x[filled, i] = np.add.reduceat(member[data], begins) / long
            hashes = word_hashes(data, starts, ends)
            same_owner = np.append(owner[1:] == owner[:-1], False)
            pair = mixed(hashes + np.roll(hashes, -1) * np.uint64(3))
            for i, value in enumerate((hashes, pair)):
                key = mixed(value + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                _, firsts = np.unique(key, return_index=True)
                again = np.ones(len(key))
                again[firsts] = 0
                if i:
                    again *= same_owner
                x[:, len(_KINDS) + i] = np.bincount(home, again, minlength=n) / size
            length = (ends - starts).astype(float)
            x[:, -5] = np.bincount(home, length, minlength=n) / size / 10
            x[:, -4] = np.sqrt(np.bincount(home, length ** 2, minlength=n) / size) / 10
            capital = (data[starts] >= 65) & (data[starts] <= 90)
            x[:, -3] = np.bincount(home, capital, minlength=n) / size
            last = data[ends - 1]
            x[:, -2] = np.bincount(home, (last < 48) | ((last > 57) & (last < 65)), minlength=n) / size
            x[:, -1] = np.log1p(size) / 5 * (np.bincount(home, minlength=n) > 0)
        yield first, x, bags


@dataclass(frozen=True)
class AttentionModel:
    """Gated attention over encoded passages, and a logistic score of their weighted mean."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, bags: np.ndarray) -> dict[str, np.ndarray]:
        w, at = self.weights, np.concatenate(([0], np.cumsum(bags)[:-1]))
        z = np.clip((x - self.mean) / self.scale, -6, 6)
        h = np.tanh(z @ w["encode"] + w["encode0"])
        t, g = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-h @ w["gate"]))
        e = (t * g) @ w["attend"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, at), bags))
        a = e / np.repeat(np.add.reduceat(e, at), bags)
        bag = np.add.reduceat(a[:, None] * h, at)
        odds = bag @ w["score"] + w["score0"]
        return {"z": z, "h": h, "t": t, "g": g, "a": a, "bag": bag, "p": 1 / (1 + np.exp(-np.clip(odds, -30, 30)))}

    def gradients(self, x: np.ndarray, bags: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(x, bags)
        d = (f["p"] - y) / len(y)
        bag = np.repeat(d, bags)[:, None] * w["score"]
        own = (bag * f["h"]).sum(axis=1)
        mean = np.repeat(np.add.reduceat(f["a"] * own, np.concatenate(([0], np.cumsum(bags)[:-1]))), bags)
        e = f["a"] * (own - mean)
        t = e[:, None] * w["attend"] * f["g"] * (1 - f["t"] ** 2)
        g = e[:, None] * w["attend"] * f["t"] * f["g"] * (1 - f["g"])
        h = (f["a"][:, None] * bag + t @ w["tanh"].T + g @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": f["z"].T @ h, "encode0": h.sum(axis=0), "tanh": f["h"].T @ t, "gate": f["h"].T @ g,
                "attend": (f["t"] * f["g"]).T @ e, "score": f["bag"].T @ d, "score0": d.sum(keepdims=True)}


def train(x: np.ndarray, bags: np.ndarray, y: np.ndarray, width: int = 24, inner: int = 12, steps: int = 600,
          rate: float = 0.01, decay: float = 1e-4, seed: int = 5) -> AttentionModel:
    """Fit by Adam on documents of ``bags`` passages each."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (x.shape[1], width), "encode0": (width,), "tanh": (width, inner), "gate": (width, inner),
              "attend": (inner,), "score": (width,), "score0": (1,)}
    w = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if k[-1] != "0" else np.zeros(s) for k, s in shapes.items()}
    model = AttentionModel(x.mean(axis=0), x.std(axis=0) + 1e-3, w)
    first = np.concatenate(([0], np.cumsum(bags)))
    m, v = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for step in range(1, steps + 1):
        some = rng.choice(len(y), min(len(y), 256), replace=False)
        rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in some])
        for k, g in model.gradients(x[rows], bags[some], y[some]).items():
            m[k] = 0.9 * m[k] + 0.1 * g
            v[k] = 0.999 * v[k] + 0.001 * g * g
            w[k] -= rate * (m[k] / (1 - 0.9 ** step) / (np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-8) + decay * w[k])
    return model


def fit(docs: DataFrame, labels: DataFrame, folds: int, held_out: int) -> AttentionModel | None:
    """Fit on a bounded sample of labelled documents outside the held-out fold; None without any."""
    own = (labels.where("quality is not null").where(fold("doc_id", folds) != held_out)
           .select("doc_id", "quality").distinct())
    chosen = cut(bounded(own.where("quality = 1"), "doc_id", LABELLED_PER_CLASS)
                 .union(bounded(own.where("quality = 0"), "doc_id", LABELLED_PER_CLASS)))

    def encode(batches):
        for b in batches:
            label = b.column(1).to_pylist()
            for first, x, bags in passages(b.column(0).to_pylist()):
                ends = np.concatenate(([0], np.cumsum(bags)))
                yield pa.record_batch([pa.array([x[i:j].astype("<f4").tobytes() for i, j in zip(ends, ends[1:])]),
                                       pa.array(label[first:first + len(bags)], pa.int32())], names=["x", "y"])

    rows = (docs.join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("int"))
            .mapInArrow(encode, "x binary, y int").collect())
    if not rows:
        return None
    bagged = [np.frombuffer(r["x"], "<f4").reshape(-1, len(_KINDS) + 7) for r in rows]
    return train(np.concatenate(bagged).astype(np.float64), np.array([len(x) for x in bagged]),
                 np.array([r["y"] for r in rows], np.float64))


def quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", folds: int = 5,
            held_out: int = 0, threshold: float = 0.3) -> DataFrame:
    """Quality of every document.

    Fits on ``docs`` with ``labels`` (doc_id, quality 0 or 1) outside fold
    ``held_out``. Returns one row per input row: ``doc_id``, ``held_out``,
    ``score`` between 0 and 1 and ``predicted``, 1 from ``threshold`` on. Only the
    text decides; null and empty texts are one empty passage. Without labels
    every score is 0.5.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    model = fit(rows, labels.select("doc_id", "quality"), folds, held_out)

    def score(batches):
        for b in batches:
            p = np.full(b.num_rows, 0.5)
            for first, x, bags in passages(b.column(1).to_pylist()) if model else ():
                p[first:first + len(bags)] = model.forward(x, bags)["p"]
            yield pa.record_batch([b.column(0), b.column(2), pa.array(p)], names=["doc_id", "held_out", "score"])

    return (rows.select(F.col("doc_id").cast("long"), "text", (fold("doc_id", folds) == held_out).alias("held_out"))
            .mapInArrow(score, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents."""
    return quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
