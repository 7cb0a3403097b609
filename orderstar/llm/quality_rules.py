"""Documents filtered by rules that vote or abstain, each weighed by how reliable it proves to be.

All work is done by Spark's own functions. No labels are used: the rules'
reliability is learned from how they agree with one another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.frames import read_table
from orderstar.session import stored

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
KEEP_FROM = 0.5

_SPACE = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
          "n_letters", "n_capitals", "n_sentence_ends")

# Rounds of expectation-maximisation at most, and the change below which they end.
ROUNDS, SETTLED = 20, 1e-3
# What is believed of the rules before any document is seen, worth BELIEF documents: how often one votes bad on a
# document with a defect it looks for, and on any other. On good documents no rule errs more often than MOST_ALARMS.
BELIEF, CATCHES, ALARMS, MOST_ALARMS = 20.0, 0.8, 0.02, 0.05

# For every rule, when a document looks bad and when it looks good; otherwise the rule abstains.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols = 0"),
    "repeated_words": ("n_repeat_words > 0.3 * n_words", "n_repeat_words = 0"),
    "repeated_lines": ("n_dup_lines > 0.5 * n_lines", "n_dup_lines = 0 and n_lines > 1"),
    "capitals": ("n_capitals > 0.4 * n_letters", "n_capitals < 0.1 * n_letters"),
    "letters": ("n_letters < 0.7 * word_chars", "n_letters > 0.9 * word_chars"),
    "sentences": ("n_sentence_ends not between 0.002 * n_words and 0.5 * n_words",
                  "n_sentence_ends between 0.02 * n_words and 0.25 * n_words"),
    "vocabulary": ("n_distinct_words < 0.2 * n_words", "n_distinct_words > 0.5 * n_words"),
    "word_length": ("word_chars not between 2.5 * n_words and 12 * n_words", "word_chars between 3.5 * n_words and 8 * n_words"),
}

# Kinds of bad documents, with the rules that look for them. Good documents are the kind without any.
KINDS = {
    "good": (),
    "signs": ("symbols", "letters"),
    "shouting": ("capitals", "sentences"),
    "repetition": ("repeated_words", "repeated_lines", "vocabulary"),
    "odd_words": ("word_length", "vocabulary"),
}


@dataclass(frozen=True)
class Reliability:
    """For every kind of document, its share of all, and how often each rule that votes on it votes bad."""

    shares: dict[str, float]
    rates: dict[tuple[str, str], float]

    def likelihood(self, kind: str) -> str:
        """SQL for the share of all documents that are of this kind and have a row's votes."""
        rates = ", ".join(f"{self.rates[kind, rule]!r}D" for rule in RULES)
        return (f"aggregate(zip_with(votes, array({rates}), (bad, rate) -> CASE WHEN bad THEN rate WHEN NOT bad THEN 1D - rate ELSE 1D END), "
                f"{self.shares[kind]!r}D, (product, factor) -> product * factor)")

    def change(self, other: Reliability) -> float:
        return max(abs(a - b) for a, b in zip([*self.shares.values(), *self.rates.values()],
                                              [*other.shares.values(), *other.rates.values()]))


def _without(text: str, signs: str) -> Column:
    return F.char_length(F.translate(text, signs, ""))


def count_features(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the numbers of :data:`COUNTS` for every whole text; null counts as empty.

    Words stand between ASCII white space. ``n_repeat_words`` are the words that
    lie in any window of eight words found twice or more in the text.
    """
    whole = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit(_SPACE))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "")
    split = whole.select("*", F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>")).alias("words"),
                         lines.alias("lines"))
    starts = F.when(F.size("words") >= WINDOW_WORDS, F.sequence(F.lit(1), F.size("words") - (WINDOW_WORDS - 1)))
    windows = split.withColumn("windows", F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW_WORDS))))
    # Windows sorted by value; only texts that have equal ones go on.
    placed = F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    ordered = windows.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    again = F.zip_with("placed", F.slice("placed", 2, F.greatest(F.lit(1), F.size("placed") - 1)),
                       lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])))
    places = F.array_sort(F.array_distinct(F.flatten(F.filter(again, lambda x: x.isNotNull()))))
    covered = F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")), lambda s, i: F.struct(
        (s["n"] + F.least(F.lit(WINDOW_WORDS), i - s["last"])).alias("n"), i.alias("last")))["n"]
    length = F.char_length("text")
    numbers = {
        "n_words": F.size("words"),
        "word_chars": _without("text", _SPACE),
        "n_symbols": length - _without("text", _SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_letters": F.char_length(F.regexp_replace("text", r"\P{L}+", "")),
        "n_capitals": F.char_length(F.regexp_replace("text", r"\P{Lu}+", "")),
        "n_sentence_ends": length - _without("text", ".!?"),
    }
    return ordered.select("doc_id", *[numbers[c].cast("long").alias(c) for c in COUNTS])


def vote(counted: DataFrame) -> DataFrame:
    """``counted`` with ``votes``, one per rule: true for bad, false for good, null where it abstains."""
    return counted.withColumn("votes", F.array(*[F.when(F.expr(bad), True).when(F.expr(good), False) for bad, good in RULES.values()]))


def kind_probabilities(votes: DataFrame, reliability: Reliability) -> DataFrame:
    """``votes`` with the probability of every kind, in a column of its name."""
    likely = votes.selectExpr("*", f"array({', '.join(map(reliability.likelihood, KINDS))}) AS likely")
    total = "aggregate(likely, 0D, (a, b) -> a + b)"
    return likely.selectExpr(*votes.columns, *[f"likely[{i}] / {total} AS {kind}" for i, kind in enumerate(KINDS)])


def learn_reliability(votes: DataFrame) -> Reliability:
    """How far each rule can be trusted on each kind of document, by expectation-maximisation.

    Documents with equal votes count as one row with a weight, so each round
    reads at most 3 to the power of the number of rules.
    """
    patterns = stored(votes.groupBy("votes").agg(F.count("*").alias("n"))).coalesce(1)
    belief = {(kind, rule): CATCHES if rule in own else ALARMS for kind, own in KINDS.items() for rule in RULES}
    known = Reliability({kind: 0.03 if own else 1 - 0.03 * (len(KINDS) - 1) for kind, own in KINDS.items()}, belief)
    for _ in range(ROUNDS):
        sums = [f"sum(n * {kind}) {of} AS {kind}_{name}" for kind in KINDS for name, of in (
            ("all", ""), ("voted", "FILTER (WHERE bad IS NOT NULL)"), ("bad", "FILTER (WHERE bad)"))]
        rows = (kind_probabilities(patterns, known).selectExpr("n", *KINDS, "posexplode(votes) AS (rule, bad)")
                .groupBy("rule").agg(F.sum("n").alias("n"), *map(F.expr, sums)).collect())
        if not rows:
            break
        sums = {list(RULES)[r["rule"]]: r for r in rows}
        rates = {(kind, rule): ((sums[rule][kind + "_bad"] or 0) + BELIEF * rate) / ((sums[rule][kind + "_voted"] or 0) + BELIEF)
                 for (kind, rule), rate in belief.items()}
        rates |= {("good", rule): min(rates["good", rule], MOST_ALARMS) for rule in RULES}
        before, known = known, Reliability({kind: (rows[0][kind + "_all"] + 1) / (rows[0]["n"] + len(KINDS)) for kind in KINDS}, rates)
        if known.change(before) < SETTLED:
            break
    return known


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Which documents are worth keeping.

    Returns one row per input row: ``doc_id``, the numbers of :data:`COUNTS`,
    the rules' votes, ``quality`` (probability that the document is good), that
    of every kind of bad document,
    ``base_failed`` (under 20 words, or over 30 percent of them repeated) and
    ``kept``. Null and wordless texts fail. Null and repeated ids stay. Other
    columns are ignored.
    """
    votes = stored(vote(count_features(docs, doc_id, text)))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (kind_probabilities(votes, learn_reliability(votes)).withColumnRenamed("good", "quality")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM)))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document, with the counts behind it."""
    return judge_quality(read_table(spark, tables_dir, "documents")).select("doc_id", *COUNTS[:5], "base_failed", "kept")
