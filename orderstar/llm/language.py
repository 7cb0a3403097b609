"""Language identification by bit-sliced Bloom filters over character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.llm.frames import read_table
from orderstar.llm.labelled import bounded_each, fold
from orderstar.llm.textbytes import chunks, mixed

# Documents of each language read for fitting, n-grams kept per language, and size of the filters.
SAMPLE = 5_000
GRAMS_PER_LANGUAGE = 4_000
SLOT_BITS = 18
PROBES = 3

_LETTER = regex.compile(r"\p{L}")
_CLEAN = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def grams(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Four-byte n-grams of the lower-cased letters: (index of the first text, n-grams, offsets by text).

    White space and signs count as one byte of space; n-grams of two of them in a row are left out.
    """
    for first, data, at in chunks([b" " + (t or "").lower().encode().translate(_CLEAN) for t in texts]):
        two = data[:-1] | data[1:].astype(np.uint16) << np.uint16(8)
        four = two[:at[-1]] | two[2:at[-1] + 2].astype(np.uint32) << np.uint32(16)
        blank = np.uint16(0x2020)
        keep = (two[:at[-1]] != blank) & (two[1:at[-1] + 1] != blank) & (two[2:at[-1] + 2] != blank)
        yield first, four[keep], np.concatenate(([0], np.cumsum(keep)))[at]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        langs = np.array(b.column(1).to_pylist(), object)
        texts = np.array(b.column(0).to_pylist(), object)
        sizes = dict(zip(langs, b.column(2).to_pylist()))
        for lang, size in sizes.items():
            for _, found, _ in grams(list(texts[langs == lang])):
                kinds, counts = np.unique(found, return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(kinds), pa.string()), pa.array([size] * len(kinds), pa.int64()),
                                       pa.array(kinds.astype(np.int64)), pa.array(counts)],
                                      names=["lang", "of_label", "gram", "n"])


@dataclass(frozen=True)
class LanguageFilters:
    """One Bloom filter per language, stored side by side: bit l % 64 of every slot in row l // 64 belongs to language l."""

    languages: tuple[str, ...]
    slots: np.ndarray

    @staticmethod
    def _places(found: np.ndarray) -> list[np.ndarray]:
        spread = mixed(found.astype(np.uint64) + np.uint64(1))
        return [spread >> np.uint64(i * SLOT_BITS) & np.uint64((1 << SLOT_BITS) - 1) for i in range(PROBES)]

    @classmethod
    def build(cls, by_language: dict[str, np.ndarray]) -> LanguageFilters:
        slots = np.zeros((-(-len(by_language) // 64), 1 << SLOT_BITS), np.uint64)
        for i, found in enumerate(by_language.values()):
            for place in cls._places(found):
                slots[i // 64, place] |= np.uint64(1 << i % 64)
        return cls(tuple(by_language), slots)

    def members(self, found: np.ndarray) -> list[np.ndarray]:
        """For each n-gram, bitmasks of all languages that contain it, one for every 64 languages."""
        places = self._places(found)
        return [np.bitwise_and.reduce([row[p] for p in places]) for row in self.slots]

    def false_rate(self) -> np.ndarray:
        """Share of foreign n-grams that each language's filter lets pass."""
        return np.array([(self.slots[i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() ** PROBES
                         for i in range(len(self.languages))])

    def rates(self, texts: list[str | None]) -> np.ndarray:
        """Share of each text's n-grams that each language contains, corrected for false positives."""
        out, wrong = np.zeros((len(texts), len(self.languages))), self.false_rate()
        for first, found, at in grams(texts):
            masks, n = self.members(found), np.maximum(1, np.diff(at))
            for i in range(len(self.languages)):
                hits = np.diff(np.concatenate(([0], np.cumsum(masks[i // 64] >> np.uint64(i % 64) & np.uint64(1))))[at]
                               .astype(np.int64))
                out[first:first + len(n), i] = np.maximum(0, (hits / n - wrong[i]) / (1 - wrong[i]))
        return out


def fit(docs: DataFrame, most: int = SAMPLE) -> LanguageFilters:
    """Filters of the most frequent n-grams of each language in a bounded sample of its ``docs`` (doc_id, text, lang)."""
    rows = bounded_each(docs.where("text is not null and lang is not null"), "doc_id", "lang", most)
    top = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    found = (rows.select("text", "lang", "of_label").mapInArrow(_counts, "lang string, of_label long, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n"), F.first("of_label").alias("of_label"))
             .withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= GRAMS_PER_LANGUAGE)
             .groupBy("lang").agg(F.first("of_label").alias("docs"), F.collect_list("gram").alias("grams"))
             .orderBy(F.desc("docs"), "lang").collect())
    return LanguageFilters.build({r["lang"]: np.array(r["grams"], np.int64) for r in found})


def identify_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                       folds: int = 4, held_out: int = 2) -> DataFrame:
    """Language of every document, learned from the texts and languages outside fold ``held_out``.

    Returns one row per input row: ``doc_id``, ``held_out``, ``lang_pred`` and
    ``score``: the best language's share of the evidence for the best two. Null
    texts and texts without letters are ``und`` with score 0; so is every text
    if no language is known. Texts with no known n-gram get the most frequent
    language and score 0.5. Ties go to the language of more documents.
    """
    known = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"),
                        F.col(lang).cast("string").alias("lang"))
    filters = fit(known.where(fold("doc_id", folds) != held_out))

    def predict(batches):
        for b in batches:
            texts = b.column(1).to_pylist()
            names, score = ["und"] * len(texts), np.zeros(len(texts))
            if filters.languages:
                rates = filters.rates(texts)
                best = rates.argmax(axis=1)
                two = np.sort(np.pad(rates, ((0, 0), (1, 0))), axis=1)[:, -2:]
                share = np.where(two.sum(axis=1) > 0, two[:, 1] / np.maximum(1e-12, two.sum(axis=1)), 0.5)
                for i, t in enumerate(texts):
                    if t and _LETTER.search(t):
                        names[i], score[i] = filters.languages[best[i]], share[i]
            yield pa.record_batch([b.column(0), b.column(2), pa.array(names, pa.string()), pa.array(score)],
                                  names=["doc_id", "held_out", "lang_pred", "score"])

    return (known.select(F.col("doc_id").cast("long"), "text", (fold("doc_id", folds) == held_out).alias("held_out"))
            .mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents."""
    return identify_languages(read_table(spark, tables_dir, "documents"))
