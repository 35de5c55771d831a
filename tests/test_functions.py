import datetime as dt

from pyspark.sql import functions as F
from shelfwise.functions.text import iso_timestamp, status_label, strip, truncated_number
from shelfwise.operators.listings import extract_listing_skus, classify_logistics


def test_strip_removes_unicode_whitespace(spark):
    df = spark.createDataFrame([("　 ab\t ",), ("\x1c x \x1f",), ("   ",), (None,)], "s string")
    got = [r[0] for r in df.select(strip("s")).collect()]
    assert got == ["ab", "x", "", None]


def test_truncated_number(spark):
    vals = ["7", " 12.0 ", "3.7", "-2.9", "", None, "abc", "+5", "007", "1e2", ".5"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(truncated_number("s")).collect()]
    assert got == [7, 12, 3, -2, None, None, None, 5, 7, None, 0]


def test_iso_timestamp(spark):
    vals = ["2026-12-31T10:00:00.000-03:00", "2026-12-31T10:00:00Z", "2026-12-31T10:00:00", "2024",
            "2026-13-45T99:00:00Z", "31/12/2026 10:00", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(iso_timestamp("s")).collect()]
    assert got[:3] == [dt.datetime(2026, 12, 31, 13), dt.datetime(2026, 12, 31, 10), dt.datetime(2026, 12, 31, 10)]
    assert got[3:] == [None] * 5


def test_iso_timestamp_at_the_edges(spark):
    second = dt.datetime(2026, 5, 31, 21, 0, 29)
    expected = {
        "2026-05-31T21:00:29.123456789123456789Z": second.replace(microsecond=123456),
        "2026-05-31T21:00:29.5": second.replace(microsecond=500000),
        "2026-05-31T21:00:29+18:00": second - dt.timedelta(hours=18),
        "2026-05-31T21:00:29+18:01": None, "2026-05-31T24:00:00Z": None, "2026-02-29T00:00:00Z": None,
        "2026-05-31T21:00:29Z\n": None, " 2026-05-31T21:00:29Z": None, "2026-05-31T21:00:29.": None,
    }
    df = spark.createDataFrame([(v,) for v in expected], "s string")
    assert [r[0] for r in df.select(iso_timestamp("s")).collect()] == list(expected.values())


def test_dates_are_matched_with_one_pattern(spark):
    spelled = str(iso_timestamp("s")).lower()
    assert spelled.count("rlike") == 1 and "regexp" not in spelled


def test_status_label(spark):
    df = spark.createDataFrame([("active",), ("under_review",), ("weird",), (None,)], "s string")
    assert [r[0] for r in df.select(status_label("s")).collect()] == ["ativo", "em análise", "weird", None]


ENVELOPE_DDL = ("seq BIGINT, tenant_id BIGINT, code INT, fetched_at TIMESTAMP, body STRUCT<id: STRING, title: STRING, "
                "status: STRING, price: DECIMAL(18,2), available_quantity: STRING, user_product_id: STRING, "
                "catalog_product_id: STRING, tags: ARRAY<STRING>, shipping: STRUCT<logistic_type: STRING>, "
                "variations: ARRAY<STRUCT<seller_custom_field: STRING>>, "
                "attributes: ARRAY<STRUCT<id: STRING, value_name: STRING>>>")


def _env(seq, item, variations=None, attrs=None, logistic=None, tags=None, catalog=None, code=200):
    body = {"id": item, "title": "t", "status": "active", "price": None, "available_quantity": "1",
            "user_product_id": "U", "catalog_product_id": catalog, "tags": tags,
            "shipping": None if logistic is None else {"logistic_type": logistic},
            "variations": None if variations is None else [{"seller_custom_field": v} for v in variations],
            "attributes": None if attrs is None else [{"id": "SELLER_SKU", "value_name": a} for a in attrs]}
    return (seq, 1, code, dt.datetime(2026, 1, 1), body)


def test_seller_sku_golden_cases(spark):
    rows = [
        _env(1, "a", [None, "", " A ", "B"], ["C"]),
        _env(2, "b", [" ", "B"], ["C"]),
        _env(3, "c", [" ", "B"], []),
        _env(4, "d", [], [None, "", " D "]),
        _env(5, "e", [], [" ", "D"]),
        _env(6, "f", None, None, catalog=" "),
    ]
    df = spark.createDataFrame(rows, ENVELOPE_DDL)
    got = {r.item_id: (r.seller_sku, r.listing_type) for r in extract_listing_skus(df).collect()}
    assert got == {"a": ("A", "LISTA"), "b": ("C", "LISTA"), "c": ("", "LISTA"), "d": ("D", "LISTA"),
                   "e": ("", "LISTA"), "f": (None, "CATALOGO")}


def test_fulfillment_golden_cases(spark):
    rows = [_env(1, "a", logistic="fulfillment"), _env(2, "b", logistic="drop_off", tags=["fulfillment"]),
            _env(3, "c", tags=["x", None])]
    df = spark.createDataFrame(rows, ENVELOPE_DDL)
    got = {r.item_id: r.is_fulfillment for r in classify_logistics(df).collect()}
    assert got == {"a": True, "b": True, "c": False}


def test_latest_usable_envelope_wins(spark):
    rows = [_env(1, "a", ["OLD"]), _env(2, "a", ["NEW"]), _env(3, "a", ["BAD"], code=500), _env(4, "", ["X"])]
    df = spark.createDataFrame(rows, ENVELOPE_DDL)
    assert [(r.item_id, r.seller_sku) for r in extract_listing_skus(df).collect()] == [("a", "NEW")]


def test_request_bodies(spark):
    from shelfwise.operators.requests import parse_requests

    # Made-up request bodies: (body, is an object, code, central stock).
    cases = [
        ('{"codigo": "A", "estoque_central": 5}', True, "A", 5),
        ('{"codigo": "A"}} junk', False, None, None),
        ('{"codigo": "A", "codigo": "B"}', True, "B", None),
        ('{"estoque_central": "12"}', True, None, 12),
        ('{"estoque_central": "12\\n"}', True, None, None),
        ('["codigo"]', False, None, None),
        ('{"codigo": "A"', False, None, None),
        (None, False, None, None),
    ]
    rows = [(k, 1, "POST", "/sku", None, body, None, None) for k, (body, *_) in enumerate(cases)]
    ddl = ("seq long, tenant_id long, method string, path string, received_at timestamp, body string,"
           " file_name string, content binary")
    got = parse_requests(spark.createDataFrame(rows, ddl)).orderBy("seq").collect()
    assert [(r.body_ok, r.code, r.central_stock) for r in got] == [c[1:] for c in cases]


def test_utc_date_ignores_the_session_zone(spark):
    import datetime as dt

    from shelfwise.functions.text import utc_date

    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        day = spark.sql("SELECT TIMESTAMP '2026-07-01 23:30:00 UTC' AS t").select(utc_date("t").alias("d")).first().d
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert day == dt.date(2026, 7, 1)
