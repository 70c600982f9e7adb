"""Heuristic quality rules as one table of thresholds and one Spark projection.

Every rule bounds a ratio that is measured on the whole text. All measures are
built-in expressions, so the JVM evaluates them without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeframe.llm.columns import computed_once

SPACE = r"[ \t-\r]+"  # space, tab, line feed, vertical tab, form feed, carriage return
WINDOW = 8
HELPERS = ("_inner", "_words", "_one", "_two", "_four", "_windows", "_lines", "_sorted", "_at")

#: Languages of the stop words below; texts in others aren't judged by them.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")
#: Frequent function words of these languages.
STOP_WORDS = (
    "a an and are as at be by for from he in is it of on or that the this to was with "
    "auf das dem den der die ein eine für ist mit nicht sich sie und von zu "
    "au avec ce dans des du elle en est et il la le les pour que qui un une "
    "de del el es los las lo mi no por se su te y"
).split()


@dataclass(frozen=True)
class Rule:
    """A document fails when ``measure`` lies below ``low`` or above ``high``."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


#: Rules beyond the base checks. Measures of texts without words are null and fail nothing here.
RULES = (
    Rule("word_length", "word_chars / n_words", 2.0, 20.0),
    Rule("symbols", "n_symbols / word_chars", high=0.05),
    Rule("stop_words", "n_stop_words / n_words", low=0.01),
    Rule("repeated_lines", "dup_line_chars / line_chars", high=0.3),
)


def _measures(docs: DataFrame, text: str) -> DataFrame:
    """Add the counts that rules refer to; helper columns keep arrays from being built twice."""
    whole = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn("_inner", F.btrim(whole, F.lit(" \t\n\x0b\x0c\r")))
    docs = docs.withColumn("_words", F.when(F.col("_inner") != "", F.split("_inner", SPACE)).otherwise(F.array().cast("array<string>")))
    docs = docs.withColumn("_one", F.transform("_words", lambda w: F.xxhash64(w)))
    # hashes of 2, 4 and 8 words in a row, each from two of the hashes before
    docs = docs.withColumn("_two", _joined("_one", 1)).withColumn("_four", _joined("_two", 2))
    # without four words that repeat, no eight do
    fours = F.size(F.array_distinct("_four")) < F.size("_four")
    docs = docs.withColumn("_windows", F.when(fours, _joined("_four", 4)))
    language = F.lower(F.substring_index(F.col("lang"), "-", 1)) if "lang" in docs.columns else F.lit(None).cast("string")
    stop_words = [F.xxhash64(F.lit(w)) for word in STOP_WORDS for w in (word, word.capitalize())]
    docs = docs.withColumns(
        {
            "n_words": F.size("_words").cast("bigint"),
            "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
            "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("bigint"),
            "n_stop_words": F.when(language.isin(*STOP_WORD_LANGUAGES), F.size(F.filter("_one", lambda h: h.isin(stop_words)))).cast("bigint"),
            "_lines": F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^ \t-\r]")),
        }
    )
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    docs = docs.withColumns(
        {
            "n_lines": F.size("_lines").cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "line_chars": F.length(F.array_join("_lines", "")).cast("bigint"),
            "dup_line_chars": (F.length(F.array_join("_lines", "")) - F.length(F.array_join(F.array_distinct("_lines"), ""))).cast("bigint"),
            "_sorted": F.when(repeats, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
        }
    )
    # equal windows are neighbours now; each such pair gives two positions in the text
    twice = F.zip_with("_sorted", _next("_sorted"), lambda x, y: F.when(x["h"] == y["h"], F.array(x["i"], y["i"])))
    docs = docs.withColumn("_at", F.array_sort(F.array_distinct(F.flatten(F.filter(twice, lambda p: p.isNotNull())))))
    covered = F.zip_with("_at", _next("_at"), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0), lambda n, x: n + x)
    return docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("bigint")).drop(*HELPERS)


def _joined(column: str, gap: int) -> Column:
    """Hash each element with the one ``gap`` places after it."""
    left = F.greatest(F.size(column) - gap, F.lit(0))
    return F.zip_with(F.slice(column, 1, left), F.slice(column, gap + 1, left), lambda a, b: F.xxhash64(a, b))


def _next(column: str) -> Column:
    """The array without its first element."""
    return F.slice(column, 2, F.size(column))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add the measures, ``base_failed``, ``failed_rules`` and ``kept`` to every document.

    Base checks: at least 20 words, and at most 30 % of the words in 8-word
    windows that occur twice or more. A null or blank text has no words and
    fails the base checks. The share of stop words counts only where ``lang``
    names a language that has a list; a missing or null ``lang`` passes. Repeated
    rows are judged alike. Columns of ``docs`` with the name of an added one are
    replaced.
    """
    measured = _measures(docs, text)
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    broken = []
    for rule in rules:
        top, bottom = (F.col(x.strip()) for x in rule.measure.split("/"))
        value = F.when(bottom > 0, top / bottom)
        outside = F.lit(False)
        if rule.low is not None:
            outside |= value < rule.low
        if rule.high is not None:
            outside |= value > rule.high
        broken.append(F.when(outside, F.lit(rule.name)))
    measured = measured.withColumns({"base_failed": base, "failed_rules": F.array_compact(F.array(*broken))})
    return measured.withColumn("kept", computed_once(~F.col("base_failed") & (F.size("failed_rules") == 0)))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    language = [F.col("lang")] if "lang" in docs.columns else []
    whole = docs.select(F.struct("*").alias("doc"), F.col("text"), *language)
    return judge(whole, rules).where("kept").select("doc.*")
