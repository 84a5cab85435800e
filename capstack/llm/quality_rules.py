"""Quality rules for texts, applied as a short-circuit cascade.

Each rule rejects a text by counts of its words, lines and symbols. On a sample
the cascade measures what share of texts each rule rejects and how long it takes,
and then applies the rules with the most rejections per second first, so most bad
texts never reach the slow rules. The order changes the cost, never the verdict.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Rows on which costs and rejections are estimated. The verdicts cover all rows.
SAMPLE_ROWS = 500


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once."""
    return F.transform(F.array(value), body)[0]


def word_list(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of WINDOW words found twice or more in the text."""
    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
        twice = _let(placed, lambda p: F.array_sort(F.transform(F.filter(
            p, lambda e, i: F.coalesce(F.get(p, i - 1)["run"] == e["run"], F.lit(False))
            | F.coalesce(F.get(p, i + 1)["run"] == e["run"], F.lit(False))), lambda e: e["at"])))
        gaps = _let(twice, lambda t: F.transform(
            t, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(t, i + 1) - at, F.lit(WINDOW)))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    runs = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1),
                       lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW))))
    counted = _let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0).cast("long")


def text_counts(docs: DataFrame) -> DataFrame:
    """docs with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    A null text has no words. Columns of docs with these names are replaced."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != "")
    return (
        docs.withColumn("_words", word_list(text))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.translate(text, WHITE_SPACE, "")).cast("long"))
        .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
        .withColumn("n_dup_lines", _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
        .withColumn("n_repeat_words", repeated_words(F.col("_words")))
        .drop("_words")
    )


def base_failed() -> Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


#: Each rule is true for a text that it rejects.
RULES: dict[str, Column | Callable[[], Column]] = {
    "many_symbols": lambda: F.col("n_symbols") * 10 > F.col("n_words") * 2,
    "long_words": lambda: F.col("word_chars") > 20 * F.col("n_words"),
    "short_words": lambda: F.col("word_chars") < 2 * F.col("n_words"),
    "repeated_lines": lambda: F.col("n_dup_lines") * 10 > 3 * F.regexp_count("text", F.lit("\n")) + 3,
    "mostly_capitals": lambda: F.regexp_count("text", F.lit(r"\p{Lu}")) * 2 > F.col("word_chars"),
}


def cheapest_order(docs: DataFrame, rules: dict[str, Callable[[], Column]]) -> list[str]:
    """The names of the rules, most rejections per second first."""
    sample = docs.limit(SAMPLE_ROWS).cache()
    sample.count()
    gains = {}
    for name, rule in rules.items():
        began = perf_counter()
        rejected = sample.agg(F.count_if(rule())).first()[0]
        gains[name] = rejected / (perf_counter() - began)
    sample.unpersist()
    return sorted(gains, key=lambda name: -gains[name])


def apply_rules(docs: DataFrame, rules: dict[str, Callable[[], Column]] | None = None) -> DataFrame:
    """docs with the columns of text_counts, base_failed and kept.

    kept is false for texts with fewer than 20 words, with more than 30% of their
    words in repeated runs, or rejected by one of the rules. Null and empty texts
    are rejected."""
    rules = RULES if rules is None else rules
    counted = text_counts(docs).withColumn("base_failed", base_failed())
    order = cheapest_order(counted, rules)
    verdict = reduce(lambda later, name: F.when(rules[name](), False).otherwise(later), reversed(order), F.lit(True))
    return counted.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(verdict))
