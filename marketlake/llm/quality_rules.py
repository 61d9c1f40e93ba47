"""Keeps or drops a text by a table of thresholds, compiled into one projection of built-in functions.

`measures` turns a text into a struct of counts in one pass over its words; `RULES` bounds ratios of
them. All of it runs inside Spark's own expressions, with no shuffle and no Python.

A null text has no words, fails the base rules and is dropped, as is an empty one. Ratios with a
zero denominator count as 0. Repeated documents are judged alike. Existing columns named like an
added one are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8  # a power of two
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a and as at be by for from in is it of on or that the this to was with "
    "au avec dans de des du en est et la le les par pas pour que qui sur un une "
    "als auf das dem den der des die ein eine im ist mit nicht sich und von zu "
    "al como con del el en es las lo los no para por que se su una y"
).split()


class Rule(NamedTuple):
    """A text fails if numerator / denominator is below `least` or above `most`."""

    name: str
    numerator: str
    denominator: str
    least: float
    most: float


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.0, 20.0),
    Rule("symbols_per_word", "n_symbols", "n_words", 0.0, 0.2),
    Rule("stop_words", "n_stop_words", "n_words", 0.05, 1.0),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.3),
    Rule("capital_letters", "n_capitals", "word_chars", 0.0, 0.5),
)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def joined(length: int) -> Callable[[Column], Column]:
    """Hashes of twice as long runs: each hash with the one `length` places on."""
    return lambda runs: F.zip_with(runs, F.slice(runs, length + 1, F.size(runs)), lambda a, b: F.xxhash64(a, b))


def repeated_words(words: Column) -> Column:
    """Words inside any run of WINDOW words that the text has twice or more."""
    runs, length = F.transform(words, lambda word: F.xxhash64(word)), 1
    while length < WINDOW:  # a run's hash joins those of its two halves
        runs = bound(runs, joined(length))
        length *= 2
    runs = bound(runs, lambda all_: F.slice(all_, 1, F.greatest(F.size(all_) - WINDOW + 1, F.lit(0))))

    def covered(places: Column) -> Column:
        """Each place adds the words up to the next one, WINDOW at most."""
        steps = F.zip_with(places, F.slice(places, 2, F.size(places)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda n, step: n + step)

    def twice(by_hash: Column) -> Column:
        """Places of the runs whose hash stands next to an equal one in the sorted array."""
        same = lambda x, k: F.coalesce(F.get(by_hash, k)["run"] == x["run"], F.lit(False))
        found = F.filter(by_hash, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return F.array_sort(F.transform(found, lambda x: x["place"]))

    def count(runs: Column) -> Column:
        by_hash = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("bigint")).otherwise(
            bound(bound(by_hash, twice), covered)
        )

    return bound(runs, count)


def measures(text: str = "text") -> Column:
    """A struct of counts over a whole text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(whole, SPACE), lambda word: word != "")

    def counts(words: Column, lines: Column) -> Column:
        stop_words = F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)),
            "n_capitals": F.regexp_count(whole, F.lit("[A-Z]")),
            "n_stop_words": F.size(stop_words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_words(words),
        }
        return F.struct(*(value.cast("bigint").alias(name) for name, value in fields.items()))

    return bound(words, lambda w: bound(lines, lambda x: counts(w, x)))


def passes(rules: Iterable[Rule], counts: str) -> Column:
    """Whether a struct of counts keeps to every rule of the table."""
    verdict = F.lit(True)
    for rule in rules:
        ratio = F.coalesce(F.try_divide(F.col(f"{counts}.{rule.numerator}"), F.col(f"{counts}.{rule.denominator}")), F.lit(0.0))
        verdict &= ratio.between(rule.least, rule.most)
    return verdict


def judge(docs: DataFrame, rules: Iterable[Rule] = RULES) -> DataFrame:
    """`docs` with `measures`, `base_failed` (under 20 words, or over 30% of them in repeated runs)
    and `kept` (neither base nor table rules broken)."""
    few, repeats = F.col("measures.n_words") < 20, 100 * F.col("measures.n_repeat_words") > 30 * F.col("measures.n_words")
    return (
        docs.withColumn("measures", measures())
        .withColumn("base_failed", few | repeats)
        .withColumn("kept", ~F.col("base_failed") & passes(rules, "measures"))
    )


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    judged = judge(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(f"measures.{c}" for c in counts), "base_failed", "kept")
