"""Toxicity scores by weak supervision: lexicon and pattern voters, a label model and a linear classifier."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderstar.llm.frames import read_table
from orderstar.llm.labelled import bounded, fold
from orderstar.llm.textbytes import chunks, eight_bytes, mixed, words
from orderstar.session import cut

# Bounds of what fitting reads: labelled documents per class, others, and word beginnings kept.
LABELLED_PER_CLASS = 8_000
UNLABELLED = 8_000
PATTERNS = 400
MOST_VOTERS = 48

# Insults by language; each language is one voter.
LEXICONS = {
    "english": "idiot idiots moron morons loser losers stupid dumb worthless pathetic disgusting trash scum clown "
               "garbage filth vermin imbecile jerk crap bastard",
    "german": "arschloch idiot dummkopf abschaum versager trottel widerlich wertlos schwachkopf dreckskerl",
    "french": "connard salaud abruti crétin ordure imbécile minable dégoûtant salope débile",
    "spanish": "idiota estúpido imbécil basura escoria asqueroso payaso gilipollas cabrón patético",
}

_LETTER = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
_CLEAN = bytes(b if _LETTER[b] else 32 for b in range(256))
_LENGTHS = range(3, 9)
# Steps of a text's signs of toxicity, in number and per word, that have weights of their own.
_COUNTS = (1, 2, 3, 4, 6, 9)
_RATES = (0.001, 0.002, 0.004, 0.008, 0.016, 0.032)


def beginnings(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Word beginnings of 3 to 8 bytes as integers, a word's end counting as a byte.

    Yields (index of the first text, words of each text, text of each beginning, beginning).
    """
    plain = [(t or "").lower().encode().translate(_CLEAN) for t in texts]
    for first, data, at in chunks(plain):
        starts, ends = words(data, _LETTER)
        eight, length = eight_bytes(data)[starts], ends - starts
        owner = np.searchsorted(at, starts, side="right") - 1
        found = [(owner[length + 1 >= n], eight[length + 1 >= n] & np.uint64((1 << 8 * n) - 1)) for n in _LENGTHS]
        yield first, np.bincount(owner, minlength=len(at) - 1), np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each beginning, the toxic and the clean documents of a run that have it."""
    for b in batches:
        toxic = b.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for first, _, owner, value in beginnings(b.column(0).to_pylist()):
            order = np.lexsort((owner, value))
            owner, value = owner[order], value[order]
            once = np.concatenate(([True], (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])))[:len(value)]
            owner, value = owner[once], value[once]
            kinds, at = np.unique(value, return_index=True)
            bad = np.add.reduceat(toxic[first + owner].astype(np.int64), at) if len(at) else at
            yield pa.record_batch([pa.array(kinds.view(np.int64)), pa.array(bad),
                                   pa.array(np.diff(np.append(at, len(value))) - bad)], names=["pattern", "toxic", "clean"])


@dataclass(frozen=True)
class Counter:
    """Counts a few chosen beginnings in texts."""

    patterns: np.ndarray  # sorted

    def count(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For runs of texts: index of the first, a row of counts per text, and words per text."""
        maybe = np.zeros(1 << 16, bool)
        maybe[mixed(self.patterns) >> np.uint64(48)] = True
        for first, lengths, owner, value in beginnings(texts):
            hit = maybe[mixed(value) >> np.uint64(48)]
            owner, value = owner[hit], value[hit]
            at = np.minimum(np.searchsorted(self.patterns, value), len(self.patterns) - 1)
            hit = self.patterns[at] == value
            counts = np.bincount(owner[hit] * len(self.patterns) + at[hit], minlength=len(lengths) * len(self.patterns))
            yield first, counts.reshape(len(lengths), -1), lengths


def _lexicon_patterns(text: str) -> np.ndarray:
    """The longest beginning of every word: the whole word with its end if that is at most 8 bytes long."""
    return np.unique([int.from_bytes((w.encode() + b" ")[:8], "little") for w in text.split()]).astype(np.uint64)


def _is_prefix(a: np.uint64, b: np.uint64) -> bool:
    n = (int(a).bit_length() + 7) // 8
    return a != b and int(b) & ((1 << 8 * n) - 1) == int(a)


def signs(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Features of the linear classifier: how many signs a text has, in all, per word, and of which kind."""
    total = counts.sum(axis=1)
    rate = total / np.maximum(1, lengths)
    return np.hstack([*((total >= n)[:, None] for n in _COUNTS), *((rate >= x)[:, None] for x in _RATES), counts > 0])


def choose_voters(seen: np.ndarray, label: np.ndarray, most: int = MOST_VOTERS) -> list[int]:
    """Patterns that together cover the toxic rows, best first; ``label`` is 1, 0 or NaN."""
    toxic, clean, chosen = label == 1, label == 0, []
    open_, cost = toxic.copy(), 3 * seen[clean].sum(axis=0) / max(1, clean.sum())
    while len(chosen) < most and open_.any():
        gain = seen[open_].sum(axis=0) / toxic.sum() - cost
        best = int(gain.argmax())
        if gain[best] < 1.5 / toxic.sum():
            break
        chosen.append(best)
        open_ &= ~seen[:, best]
    return chosen


def label_model(votes: np.ndarray, label: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior of the toxic class for every row, from binary votes and the labels there are.

    Expectation maximization of a generative model: a class prior and, for
    every voter, how often it fires in each class. A voter that does not fire
    abstains; only a text on which all are silent counts as such. Voters that still agree
    given the class are correlated; each one's evidence is divided by the
    number of voters it amounts to, so copies of one signal count once.
    """
    known, silent = ~np.isnan(label), ~votes.any(axis=1)
    post = np.where(known, label, np.where(silent, 0.05, 0.7))
    for _ in range(rounds):
        n1, n0 = post.sum(), (1 - post).sum()
        fire1, fire0 = (votes.T @ post + 0.5) / (n1 + 1), (votes.T @ (1 - post) + 0.5) / (n0 + 1)
        rest = votes - post[:, None] * fire1 - (1 - post)[:, None] * fire0
        spread = np.sqrt((rest ** 2).mean(axis=0)) + 1e-9
        same = np.clip(rest.T @ rest / len(rest) / np.outer(spread, spread), 0, 1)
        share = 1 / np.maximum(1, (same ** 2).sum(axis=1))
        quiet = np.log((post[silent].sum() + 0.5) / ((1 - post[silent]).sum() + 0.5))
        odds = np.where(silent, quiet, np.log((n1 + 1) / (n0 + 1)) + votes @ (np.log(fire1 / fire0) * share))
        post = np.where(known, 0.98 * label + 0.01, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return post


def fit_linear(x: np.ndarray, target: np.ndarray, penalty: float = 0.1, rounds: int = 15) -> np.ndarray:
    """Logistic regression on soft targets by Newton steps; the last weight is the intercept."""
    used = np.flatnonzero(x.any(axis=0))
    all_weights = np.zeros(x.shape[1] + 1)
    x = np.hstack([x[:, used], np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge), x.T @ (target - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    all_weights[np.append(used, -1)] = w
    return all_weights


def fit(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> tuple[Counter, np.ndarray]:
    """Fit on a bounded sample of ``docs`` (doc_id, text) outside the held-out fold; ``labels`` has doc_id and toxic."""
    own = labels.where("toxic is not null").where(fold("doc_id", folds) != held_out).select("doc_id", "toxic").distinct()
    chosen = cut(bounded(own.where("toxic = 1"), "doc_id", LABELLED_PER_CLASS)
                 .union(bounded(own.where("toxic = 0"), "doc_id", LABELLED_PER_CLASS)))
    known = cut(docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    bad, good = max(1, totals.get(1, 0)), max(1, totals.get(0, 0))
    ranked = (known.mapInArrow(_frequencies, "pattern long, toxic long, clean long")
              .groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where("toxic >= 2").withColumn("gap", F.col("toxic") / bad - F.col("clean") / good)
              .withColumn("score", F.col("gap") / F.sqrt((F.col("toxic") + F.col("clean") + 1) / (bad + good)))
              .where("gap > 0").orderBy(F.desc("score"), "pattern").limit(PATTERNS))
    mined = np.array([r["pattern"] for r in ranked.select("pattern").collect()], np.int64).view(np.uint64)
    lexicons = [_lexicon_patterns(words_) for words_ in LEXICONS.values()]
    counter = Counter(np.unique(np.concatenate([mined, *lexicons])))

    def counted(batches):
        for b in batches:
            for first, counts, lengths in counter.count(b.column(0).to_pylist()):
                row, at = np.nonzero(counts)
                ends = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=len(counts))))).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (at, counts[row, at])]
                yield pa.record_batch([b.column(1)[first:first + len(counts)], pa.array(lengths), *lists],
                                      names=["toxic", "words", "at", "n"])

    others = (bounded(docs.select("doc_id").where(fold("doc_id", folds) != held_out), "doc_id", UNLABELLED)
              .join(labels.select("doc_id"), "doc_id", "left_anti"))
    rows = (known.select("text", F.col("toxic").cast("int"))
            .union(docs.join(F.broadcast(others), "doc_id").select("text", F.lit(None).cast("int")))
            .mapInArrow(counted, "toxic int, words long, at array<int>, n array<int>").collect())
    counts = np.zeros((len(rows), len(counter.patterns)), np.int32)
    for i, r in enumerate(rows):
        counts[i, r["at"]] = r["n"]
    label = np.array([np.nan if r["toxic"] is None else r["toxic"] for r in rows], np.float64)
    lengths = np.array([r["words"] for r in rows], np.int64)

    lexicon = [np.isin(counter.patterns, x) for x in lexicons]
    steps = [counts >= n for n in (1, 2, 3)]
    chosen = [choose_voters(step, label) for step in steps]
    votes = [counts[:, x].any(axis=1) for x in lexicon] + [step[:, at] for step, x in zip(steps, chosen) for at in x]
    used: list[np.uint64] = []
    for p in counter.patterns[[*np.flatnonzero(np.any(lexicon, axis=0)), *chosen[1], *chosen[0]]]:
        if not any(p == q or _is_prefix(p, q) or _is_prefix(q, p) for q in used):
            used.append(p)
    used = np.sort(np.array(used, np.uint64))
    x = signs(counts[:, np.isin(counter.patterns, used)], lengths)
    if not (label == 1).any():
        return Counter(used), np.array([4.0] + [0.0] * (x.shape[1] - 1) + [-3.0])
    return Counter(used), fit_linear(x, label_model(np.array(votes, np.float64).T, label))


def _scores(texts: pa.Array, counter: Counter, weights: np.ndarray) -> np.ndarray:
    odds = np.zeros(len(texts))
    for first, counts, lengths in counter.count(texts.to_pylist()):
        odds[first:first + len(counts)] = signs(counts, lengths) @ weights[:-1] + weights[-1]
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def toxicity(docs: DataFrame, labels: DataFrame, scored: DataFrame | None = None, doc_id: str = "doc_id",
             text: str = "text", folds: int = 3, held_out: int = 1, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document.

    Fits on ``docs`` with ``labels`` (doc_id, toxic 0 or 1) outside fold
    ``held_out`` and scores ``scored``, by default ``docs``. Returns one row per
    row scored: ``doc_id``, ``held_out``, ``score`` between 0 and 1 and
    ``predicted``, 1 from ``threshold`` on. Only the text decides. Null and
    empty texts get the score of a text without any sign of toxicity; without
    labels the lexicons alone decide.
    """
    counter, weights = fit(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")),
                           labels.select("doc_id", "toxic"), folds, held_out)

    def score(batches):
        for b in batches:
            yield pa.record_batch([b.column(0), b.column(2), pa.array(_scores(b.column(1), counter, weights))],
                                  names=["doc_id", "held_out", "score"])

    return ((docs if scored is None else scored)
            .select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"),
                    (fold(doc_id, folds) == held_out).alias("held_out"))
            .mapInArrow(score, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", folds: int = 3,
               held_out: int = 1, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows that :func:`toxicity` predicts to be toxic; each row's own text decides, not its id."""
    counter, weights = fit(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")),
                           labels.select("doc_id", "toxic"), folds, held_out)

    def clean(batches):
        for b in batches:
            yield b.select(["doc"]).filter(pa.array(_scores(b.column(1), counter, weights) < threshold))

    left = (docs.select(F.struct("*").alias("doc"), F.col(text).cast("string").alias("text"))
            .mapInArrow(clean, StructType().add("doc", docs.schema)))
    return left.select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns])


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    return toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
