"""Words and lines of a text as column expressions, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, also where `body` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_words(text: Column) -> Column:
    """The words of a text in order; none for an empty text, NULL for NULL."""
    return F.filter(F.split(text, SPACE_RUN), lambda w: w != "")


def text_lines(text: Column) -> Column:
    """The lines of a text that hold a word, in order."""
    return F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
