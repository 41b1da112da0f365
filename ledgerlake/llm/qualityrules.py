r"""Quality rules for documents, applied as a cascade that tries the most worthwhile rule first.

Every document is measured once: words, symbols, repeated lines and repeated passages. A rule is a SQL condition over
these measures and the text. Before a run, each rule's cost and the share of documents it rejects are estimated on a
sample; the cascade then tries the rules in the order of rejections per second, and a document that fails one is spared
the rest. The order decides only the speed: a document is kept when it fails no rule.

Measures and rules are Spark SQL expressions and run inside the JVM. Words are runs of characters other than
``[\x20\x09-\x0D]``.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import work_dir
from ledgerlake.sources.sinks import materialize

# Documents below these bounds carry too little text, or too much of it twice, for the other rules to matter.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
PASSAGE_WORDS = 8

# Each condition is true for a document to reject.
RULES: dict[str, str] = {
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "stutter": r"transform(array(split(text, r'[ \t-\r]+')), w -> size(filter(w, (x, i) -> x = get(w, i - 1))))[0] * 5 > n_words",
    "capitals": r"2 * length(regexp_replace(text, r'\P{Lu}+', '')) > length(regexp_replace(text, r'\P{L}+', ''))",
    "words_without_letters": r"10 * size(filter(split(text, r'[ \t-\r]+'), w -> w rlike r'\p{L}')) < 7 * n_words",
    "cut_off_lines": r"2 * size(filter(split(text, r'\n'), l -> l rlike r'(\.\.\.|…)[ \t-\r]*$')) > n_lines",
    "list_lines": r"10 * size(filter(split(text, r'\n'), l -> l rlike r'^[ \t-\r]*[-*•●·]')) > 9 * n_lines",
}

# Documents on which costs and rejections are estimated.
SAMPLE_ROWS = 5_000

_SPACES = " \t\n\x0b\x0c\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _length_without(text: Column, characters: str) -> Column:
    """Length of the text once all of these characters are taken out."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return F.length(text)


def _passage_hashes(words: Column) -> Column:
    """A 64-bit hash of every 8 consecutive words, made from pairs of words, then pairs of pairs, and so on."""

    def join_at(hashes: Column, distance: int) -> Column:
        return _let(hashes, lambda all_: F.transform(all_, lambda h, i: F.xxhash64(h, F.get(all_, i + distance))))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for distance in (1, 2, 4):
        hashes = join_at(hashes, distance)
    return F.slice(hashes, F.lit(1), F.size(words) - (PASSAGE_WORDS - 1))


def _repeated_words(words: Column) -> Column:
    """Words inside 8-word passages that the list holds more than once, the first occurrence included.

    Passages with equal hashes are neighbours once sorted. A repeated passage adds its words up to the start of the
    next repeated one.
    """
    width = F.lit(PASSAGE_WORDS)

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        same = lambda all_, x, j: x["hash"] == F.get(all_, j)["hash"]
        starts = lambda all_: F.transform(
            all_, lambda x, i: F.when(same(all_, x, i - 1) | same(all_, x, i + 1), x["start"])
        )
        repeated = F.sort_array(F.array_compact(_let(placed, starts)))
        lengths = lambda at: F.transform(at, lambda x, i: F.least(width, F.coalesce(F.get(at, i + 1) - x, width)))
        return F.aggregate(_let(repeated, lengths), F.lit(0), lambda total, n: total + n)

    count = _let(_passage_hashes(words), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0)))
    return F.when(F.size(words) > PASSAGE_WORDS, count).otherwise(F.lit(0))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the measures that rules use, all of type bigint.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, characters among ``#*$%&|<>``; ``n_lines``, the
    lines with a word; ``n_dup_lines``, those equal to an earlier line; ``n_repeat_words``, the words inside 8-word
    passages that the text holds more than once. A null text is an empty one, whose measures are 0. Repeated rows are
    measured one by one, and other columns of ``docs`` are left out.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    in_words = lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    in_lines = lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    measures = {
        "n_words": F.col("_words.n_words"),
        "word_chars": _length_without(text, _SPACES),
        "n_symbols": F.length(text) - _length_without(text, "#*$%&|<>"),
        "n_lines": F.col("_lines.n_lines"),
        "n_dup_lines": F.col("_lines.n_dup_lines"),
        "n_repeat_words": F.col("_words.n_repeat_words"),
    }
    found = docs.select(F.col("doc_id"), "text", _let(words, in_words).alias("_words"), _let(lines, in_lines).alias("_lines"))
    return found.select("doc_id", text.alias("text"), *[value.cast("bigint").alias(name) for name, value in measures.items()])


def too_short_or_repetitive() -> Column:
    """True for a measured document with few words or many repeated ones."""
    few = F.col("n_words") < MIN_WORDS
    return few | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class RuleEstimate:
    """What a rule costs, and the share of the documents that it rejects."""

    name: str
    seconds: float
    rejected: float

    @property
    def worth(self) -> float:
        return self.rejected / self.seconds


def estimate_rules(docs: DataFrame, rules: Mapping[str, str] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[RuleEstimate]:
    """Time each rule on a random sample of about ``sample_rows`` documents and count what it rejects there.

    Documents that are too short or repetitive are left out, because the cascade never sees them. An empty sample
    gives every rule the same worth.
    """
    total = docs.count()
    part = docs.select("doc_id", "text").sample(min(1.0, sample_rows / max(total, 1)), seed=7)
    seen = measure(part).where(~too_short_or_repetitive())
    sample = materialize(seen.repartition(8), work_dir(docs.sparkSession, "rule_sample"))

    def run(condition: str) -> tuple[float, float]:
        best, rejected = float("inf"), 0.0
        for _ in range(2):
            start = time.perf_counter()
            row = sample.agg(F.count_if(F.expr(condition)), F.count("text")).first()
            best = min(best, time.perf_counter() - start)
            rejected = row[0] / max(row[1], 1)
        return best, rejected

    idle, _ = run("text is null")
    found = []
    for name, condition in rules.items():
        seconds, rejected = run(condition)
        found.append(RuleEstimate(name, max(seconds - idle, 1e-3), rejected))
    return found


def by_worth(estimates: list[RuleEstimate]) -> list[str]:
    """Names of the rules, most rejections per second first, and the cheaper first among those that reject nothing."""
    return [e.name for e in sorted(estimates, key=lambda e: (-e.worth, e.seconds, e.name))]


def first_failed_rule(order: list[str], rules: Mapping[str, str] = RULES) -> Column:
    """The first rule of ``order`` that a measured document fails, or null; later rules are then not evaluated."""
    cascade = F.when(too_short_or_repetitive(), F.lit("too_short_or_repetitive"))
    for name in order:
        cascade = cascade.when(F.expr(rules[name]), F.lit(name))
    return cascade.otherwise(F.lit(None).cast("string"))


def apply_rules(docs: DataFrame, rules: Mapping[str, str] = RULES) -> DataFrame:
    """The measured documents (see :func:`measure`) with ``failed_rule``, null for documents to keep.

    Which of several failed rules is named depends on the estimated order; whether one is named does not.
    """
    order = by_worth(estimate_rules(docs, rules))
    return measure(docs).withColumn("failed_rule", first_failed_rule(order, rules))


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents`` its measures, whether it is too short or repetitive, and whether it is kept."""
    checked = apply_rules(spark.read.parquet(f"{folder}/documents.parquet"))
    return checked.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        too_short_or_repetitive().alias("base_failed"), F.col("failed_rule").isNull().alias("kept"),
    )
