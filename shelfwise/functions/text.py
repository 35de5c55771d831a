"""Column expressions for text: strip, integer text, ISO-8601 dates, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points Python's str.strip() removes: ASCII whitespace, the separators
# U+001C..U+001F, NEL, no-break space, Ogham space, U+2000..U+200A, line and
# paragraph separators, narrow no-break space, medium math space and the
# ideographic space. Written as an explicit class so Java and RE2 (DuckDB)
# read it the same way.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_STRIP_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Marketplace listing status to the label shown to sellers; other values pass through.
STATUS_LABELS = {
    "active": "ativo",
    "paused": "pausado",
    "closed": "encerrado",
    "under_review": "em análise",
    "inactive": "inativo",
    "not_yet_active": "ainda não ativo",
}

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^([+-]?)([0-9]*)\.?([0-9]*)$"
ISO_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (as Python's str.strip)."""
    return F.regexp_replace(col_(c), _STRIP_PATTERN, "")


def is_blank(c: Column | str) -> Column:
    """NULL or only white space."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def truncated_number(c: Column | str) -> Column:
    """Integer part of stripped text holding a signed integer or decimal number.

    ``'7'`` gives 7, ``'3.7'`` gives 3, ``'-2.9'`` gives -2, ``'12.0'`` gives
    12. NULL, ``''`` and any other text give NULL.
    """
    plain = F.when(col_(c).rlike(INTEGER_PATTERN), col_(c).try_cast("bigint"))  # most are, and need no stripping
    t = strip(c)
    sign = F.regexp_extract(t, DECIMAL_PATTERN, 1)
    whole = F.regexp_extract(t, DECIMAL_PATTERN, 2)
    frac = F.regexp_extract(t, DECIMAL_PATTERN, 3)
    has_digits = (F.length(whole) + F.length(frac)) > 0
    value = F.when(whole == "", F.lit(0).cast("bigint")).otherwise(
        F.concat(sign, whole).try_cast("bigint"))
    return F.coalesce(plain, F.when(t.rlike(DECIMAL_PATTERN) & has_digits, value))


def iso_timestamp(c: Column | str) -> Column:
    """Parse a full ISO-8601 date-time with optional fraction and offset; NULL otherwise.

    A value without offset is read as UTC. Fractions beyond microseconds are
    cut to microseconds.
    """
    t = col_(c)
    has_offset = t.endswith("Z") | F.substr(t, F.lit(-6), F.lit(1)).isin("+", "-")
    zoned = F.when(has_offset, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_DATETIME_PATTERN), zoned.try_cast("timestamp"))


def utc_date(c: Column | str) -> Column:
    """The UTC day of an instant, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(col_(c), F.current_timezone()))


def status_label(c: Column | str) -> Column:
    """Seller-facing label of a marketplace status; unknown values and NULL pass through."""
    pairs = []
    for key, value in STATUS_LABELS.items():
        pairs += [F.lit(key), F.lit(value)]
    labels = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(labels, col_(c)), col_(c))
