"""The same column rules as ``functions.text``, written as DuckDB SQL fragments.

Reference SQL for the jobs is built from these, so the SQL and the Spark
expressions share one definition of strip, number text and ISO dates.
"""

from __future__ import annotations

from shelfwise.functions.text import ISO_DATETIME_PATTERN, STATUS_LABELS, WHITESPACE_CLASS


def strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def truncated_sql(x: str) -> str:
    t = strip_sql(x)
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]*\\.?[0-9]*$') AND regexp_matches({t}, '[0-9]') THEN "
            f"CASE WHEN regexp_extract({t}, '^[+-]?([0-9]*)', 1) = '' THEN 0 "
            f"ELSE TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]*)', 1) AS BIGINT) END END")


def iso_timestamp_sql(x: str) -> str:
    zoned = (f"CASE WHEN regexp_matches({x}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {x} "
             f"ELSE {x} || 'Z' END")
    return f"CASE WHEN regexp_matches({x}, '{ISO_DATETIME_PATTERN}') THEN TRY_CAST({zoned} AS TIMESTAMPTZ) END"


def status_label_sql(x: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in STATUS_LABELS.items())
    return f"CASE {x} {cases} ELSE {x} END"


def ts_sql(value) -> str:
    """A Python datetime as a DuckDB TIMESTAMPTZ literal."""
    return f"TIMESTAMPTZ '{value.isoformat()}'"
