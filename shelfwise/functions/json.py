"""Typed fields of JSON request bodies, decided per row without a fixed schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import INTEGER_PATTERN

_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def body_fields(body: Column | str, names: Iterable[str]) -> Column:
    """Struct with each named field as a VARIANT; of a repeated field the last value counts."""
    return F.from_json(body, ", ".join(f"{name} variant" for name in names))


def is_object(body: Column | str) -> Column:
    """The text is one JSON object with nothing behind it."""
    body = F.col(body) if isinstance(body, str) else body
    # Inside another object, a body that ends early or late hides the field that follows it.
    framed = F.from_json(F.concat(F.lit('{"v":'), body, F.lit(',"end":1}')), "v string, end int")
    return F.coalesce((framed["end"] == 1) & F.json_object_keys(body).isNotNull(), F.lit(False))


def is_present(value: Column) -> Column:
    """The field exists and is not JSON null."""
    return F.coalesce(F.schema_of_variant(value) != "VOID", F.lit(False))


def text_field(value: Column) -> Column:
    """Field value when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def integer_field(value: Column) -> Column:
    """A JSON integer, or text holding an optionally signed ASCII integer; else NULL."""
    kind = F.schema_of_variant(value)
    as_text = F.try_variant_get(value, "$", "string")
    return (F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(value, "$", "bigint"))
            .when((kind == "STRING") & as_text.rlike(INTEGER_PATTERN), as_text.try_cast("bigint")))
