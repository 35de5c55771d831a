"""Quality rules for documents: a threshold table compiled into one projection.

Every measure is a built-in column expression, so a scan computes all rules in one pass without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import let, text_lines, text_words

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it as was with be by on not he this are or his from at which but have an had they"
    " you were their one all we can her has there been if more when will would who so no"
    " der die das und ist von zu den mit sich des auf für im dem nicht ein eine als auch es an werden aus er hat dass"
    " sie nach wird bei einer um am sind noch wie einem über einen so zum war haben nur oder aber vor zur bis"
    " le la les et est un une du en que qui dans pour pas sur plus par je au avec se ce il sont mais ou nous comme"
    " el los las y del con su lo como más pero sus al muy sin sobre este ya entre cuando todo esta ser son dos"
).split()


class Rule(NamedTuple):
    """Bounds on 100 * measure / base; a document outside them is rejected. None leaves a side open.

    Below `min_base` the ratio says too little and the rule holds.
    """

    name: str
    measure: str
    base: str
    low: int | None = None
    high: int | None = None
    min_base: int = 1


RULES = (
    Rule("word_length", "word_chars", "n_words", low=200, high=2000),
    Rule("symbols", "n_symbols", "n_words", high=25),
    Rule("stop_words", "n_stop_words", "n_words", low=5, min_base=20),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=50, min_base=4),
)

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20


def repeated_window_words(words: Column, size: int = REPEAT_WINDOW) -> Column:
    """Words inside windows of `size` words that the text holds twice or more, the first one included.

    Windows are compared by a 64-bit hash of their word hashes. Only texts with a repeat sort their windows.
    """

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (size - 1), F.lit(0)))
        return F.transform(starts, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, size))))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(ordered: Column) -> Column:
            def same(x: Column, k: Column) -> Column:
                return F.coalesce(F.get(ordered, k)["h"] == x["h"], F.lit(False))

            marked = F.transform(ordered, lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["i"]))
            return F.sort_array(F.filter(marked, lambda i: i.isNotNull()))

        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-size).alias("last"))

        def add(a: Column, i: Column) -> Column:
            return F.struct((a["n"] + F.least(F.lit(size), i - a["last"])).alias("n"), i.alias("last"))

        return F.aggregate(let(placed, repeats), start, add, lambda a: a["n"])

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(covered(found))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return let(let(hashes, windows), count)


def measures(text: Column) -> Column:
    """Struct of all measures of a text, each a long; a NULL text measures like an empty one."""
    text = F.coalesce(text, F.lit(""))
    of_words = let(
        text_words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            repeated_window_words(w).alias("n_repeat_words"),
        ),
    )
    of_lines = let(
        text_lines(text),
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    return F.struct(
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        of_words.alias("of_words"),
        of_lines.alias("of_lines"),
    )


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """True where every rule holds."""
    holds = F.lit(True)
    for rule in rules:
        measure, base = 100 * F.col(rule.measure), F.col(rule.base)
        within = F.lit(True)
        if rule.low is not None:
            within &= measure >= rule.low * base
        if rule.high is not None:
            within &= measure <= rule.high * base
        holds &= (base < rule.min_base) | within
    return holds


def rate_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the measures, `base_failed` and `kept` to documents with a `text` column.

    base_failed: under 10 words, or over a fifth of the words in repeated 5-word windows. kept: not base_failed
    and inside every rule's bounds. NULL and empty texts have no words and fail. Repeated rows are rated alike.
    Columns of the input that share a name with an added one are replaced.
    """
    added = ["word_chars", "n_symbols", "n_words", "n_stop_words", "n_repeat_words", "n_lines", "n_dup_lines"]
    own = [F.col(f"row.`{c}`") for c in docs.drop(*added, "base_failed", "kept").columns]
    rated = docs.select(F.struct("*").alias("row"), F.explode(F.array(measures(F.col("text")))).alias("m"))
    rated = rated.select(*own, "m.word_chars", "m.n_symbols", "m.of_words.*", "m.of_lines.*")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return rated.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    return rate_documents(docs.select(F.struct("*").alias("row"), "text"), rules).where("kept").select("row.*")
