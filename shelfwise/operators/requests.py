"""The raw API request log as typed commands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import json as J

# (method, path pattern, command kind); paths with {n} carry a SKU id.
ROUTES = [
    ("POST", r"^/sku$", "create_sku"),
    ("PUT", r"^/sku/[0-9]+$", "patch_sku"),
    ("DELETE", r"^/sku/[0-9]+$", "retire_sku"),
    ("POST", r"^/sku/[0-9]+/estoque-minimo$", "set_min_stock"),
    ("POST", r"^/sku/[0-9]+/vincular$", "link_item"),
    ("POST", r"^/anuncios/desvincular$", "unlink_item"),
    ("PUT", r"^/ml/estoque/cd/update$", "set_stock"),
    ("POST", r"^/sku/[0-9]+/sincronizar$", "sync_sku"),
    ("POST", r"^/sku/import/preview$", "import_preview"),
    ("POST", r"^/sku/import/confirm$", "import_apply"),
]
KINDS_WITH_SKU_ID = ["patch_sku", "retire_sku", "set_min_stock", "link_item", "sync_sku"]

# Body field -> column, for text fields and integer fields.
TEXT_FIELDS = {
    "codigo": "code", "nome": "name", "ml_item_id": "item_id", "variacao_id": "variation_id",
    "seller_sku": "seller_sku", "ml_user_product_id": "user_product_id", "inventory_id": "inventory_id",
    "store_id": "store_id", "network_node_id": "network_node_id",
}
INTEGER_FIELDS = {"estoque_central": "central_stock", "estoque_minimo": "min_stock", "quantidade": "quantity"}

PARSED_COLUMNS = [
    "seq", "tenant_id", "kind", "sku_id", "body_ok", "code", "name", "central_stock", "min_stock", "item_id",
    "variation_id", "seller_sku", "user_product_id", "inventory_id", "store_id", "quantity", "network_node_id",
]


def kind_expr() -> Column:
    expr = None
    for method, pattern, kind in ROUTES:
        cond = (F.col("method") == method) & F.col("path").rlike(pattern)
        expr = F.when(cond, kind) if expr is None else expr.when(cond, kind)
    return expr.otherwise("unknown")


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Typed commands plus ``given_<field>`` flags (present and not JSON null) for the integer fields."""
    requests = requests.withColumn("_object", J.is_object("body")).withColumn(
        "_fields", J.body_fields("body", [*TEXT_FIELDS, *INTEGER_FIELDS]))
    ok, fields = F.col("_object"), F.col("_fields")
    kind = kind_expr()
    cols = [
        "seq", "tenant_id", kind.alias("kind"),
        F.regexp_extract("path", r"^/sku/([0-9]+)", 1).alias("_sku_text"),
        ok.alias("body_ok"),
    ]
    for field, name in TEXT_FIELDS.items():
        cols.append(F.when(ok, J.text_field(fields[field])).alias(name))
    for field, name in INTEGER_FIELDS.items():
        cols.append(F.when(ok, J.integer_field(fields[field])).alias(name))
        cols.append((ok & J.is_present(fields[field])).alias(f"given_{name}"))
    out = requests.select(*cols, "received_at", "file_name", "content")
    sku = F.when(F.col("kind").isin(*KINDS_WITH_SKU_ID), F.col("_sku_text").try_cast("bigint"))
    return out.withColumn("sku_id", sku).drop("_sku_text")


def parse_requests(requests: DataFrame) -> DataFrame:
    """One typed command per request: kind, path SKU id and body fields."""
    return parsed_requests(requests).select(*PARSED_COLUMNS)


def _route_sql() -> str:
    cases = " ".join(f"WHEN method = '{m}' AND regexp_matches(path, '{p}') THEN '{k}'" for m, p, k in ROUTES)
    return f"CASE {cases} ELSE 'unknown' END"


def _text_sql(field: str) -> str:
    return f"CASE WHEN ok AND json_type(body, '$.{field}') = 'VARCHAR' THEN json_extract_string(body, '$.{field}') END"


def _int_sql(field: str) -> str:
    s = f"json_extract_string(body, '$.{field}')"
    return (f"CASE WHEN ok AND json_type(body, '$.{field}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS BIGINT) "
            f"WHEN ok AND json_type(body, '$.{field}') = 'VARCHAR' AND regexp_matches({s}, '^[+-]?[0-9]+$') "
            f"THEN TRY_CAST({s} AS BIGINT) END")


_SKU_KINDS = ", ".join(f"'{k}'" for k in KINDS_WITH_SKU_ID)
_FIELD_SQL = ",\n       ".join(
    [f"{_text_sql(f)} AS {n}" for f, n in TEXT_FIELDS.items()]
    + [f"{_int_sql(f)} AS {n}" for f, n in INTEGER_FIELDS.items()])

PARSE_REQUESTS_SQL = f"""
WITH r AS (
    SELECT *, {_route_sql()} AS kind,
           COALESCE(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
    FROM requests
),
p AS (
    SELECT seq, tenant_id, kind,
           CASE WHEN kind IN ({_SKU_KINDS}) THEN TRY_CAST(regexp_extract(path, '^/sku/([0-9]+)', 1) AS BIGINT) END
             AS sku_id,
           ok AS body_ok,
       {_FIELD_SQL}
    FROM r
)
SELECT seq, tenant_id, kind, sku_id, body_ok, code, name, central_stock, min_stock, item_id, variation_id,
       seller_sku, user_product_id, inventory_id, store_id, quantity, network_node_id
FROM p
"""
