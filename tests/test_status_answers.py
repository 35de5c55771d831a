"""Status updates matched with the marketplace's answers, in any order of arrival."""

import datetime as dt
import os
import time

import pytest

from shelfwise.schemas import schema
from shelfwise.streaming.answers import STREAM_RECEIPTS_SQL, StatusAnswerStream, stream_receipts
from shelfwise.testing import compare_with_sql

START = dt.datetime(2026, 7, 1, 12)


def _at(seconds):
    return START + dt.timedelta(seconds=seconds)


def _rows(spark, table, rows):
    names = spark.createDataFrame([], schema(table)).columns
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], schema(table))


def _request(seq, seconds):
    return {"seq": seq, "tenant_id": 1, "method": "POST", "path": "/sku/7/sincronizar", "received_at": _at(seconds)}


def _answer(call_id, seq, item, seconds, http_status):
    return {"call_id": call_id, "tenant_id": 1, "kind": "status_update", "received_at": _at(seconds),
            "request_seq": seq, "item_id": item, "http_status": http_status}


REQUESTS = [[_request(1, 0), _request(2, 10)], [_request(3, 1000)]]
ANSWERS = [
    [_answer(1, 1, "A", 5, 500), _answer(2, 1, "A", 120, 200),  # repeated: the last one in time counts
     _answer(3, 1, "A", 121, 500), _answer(4, 1, "B", 300, 200),  # both too late
     _answer(5, 2, "B", 20, None), _answer(6, 2, "other", 20, 200)],
    [_answer(7, 3, "A", 1001, 200), _answer(8, 9, "A", 1001, 200)],
]
EXPECTED = {
    (1, "A"): ("applied", _at(120), 1), (1, "B"): ("no_answer", None, 1),
    (2, "A"): ("no_answer", None, 0), (2, "B"): ("failed", _at(20), 0),
    (3, "A"): ("applied", _at(1001), 0), (3, "B"): ("no_answer", None, 0),
}


def _land(spark, folder, table, rows):
    _rows(spark, table, rows).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


@pytest.fixture
def folder(spark, tmp_path):
    _land(spark, tmp_path, "tenants", [{"tenant_id": 1, "active": True}])
    _land(spark, tmp_path, "skus", [{"sku_id": 7, "tenant_id": 1, "code": "S", "central_stock": 3, "active": True}])
    _land(spark, tmp_path, "links", [{"item_id": item, "tenant_id": 1, "sku_id": 7} for item in "AB"])
    return str(tmp_path)


def _settled(job):
    rows = job.settled().collect()
    assert len(rows) == len({(r.seq, r.item_id) for r in rows}) and {r.target for r in rows} == {"active"}
    return {(r.seq, r.item_id): (r.state, r.answered_at, r.late_receipts) for r in rows}


@pytest.mark.parametrize("backwards", [False, True])
def test_each_item_is_settled_whatever_arrives_first(spark, folder, backwards):
    step = -1 if backwards else 1
    for requests, answers in zip(REQUESTS[::step], ANSWERS[::step]):
        _land(spark, folder, "requests", requests)
        _land(spark, folder, "marketplace_calls", answers)
        time.sleep(1.1)  # files are read in the order of their times, in full seconds
    job = StatusAnswerStream(spark, folder, max_files_per_trigger=1).run()
    assert _settled(job) == EXPECTED


def test_unanswered_items_are_reported_once_also_after_a_restart(spark, folder):
    _land(spark, folder, "requests", REQUESTS[0])
    _land(spark, folder, "marketplace_calls", ANSWERS[0])
    job = StatusAnswerStream(spark, folder).run()
    assert job.overdue().isEmpty()  # no request shows yet that their time is over
    for _ in range(2):
        again = StatusAnswerStream(spark, folder, folder=job.folder).run()
        assert again.overdue().isEmpty()
    _land(spark, folder, "requests", REQUESTS[1])
    _land(spark, folder, "marketplace_calls", ANSWERS[1])
    for _ in range(2):
        again = StatusAnswerStream(spark, folder, folder=job.folder).run()
        assert sorted((r.seq, r.item_id) for r in again.overdue().collect()) == [(1, "B"), (2, "A")]
        assert _settled(again) == EXPECTED


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_all_tables_match_sql(spark, data_root, name):
    tables = os.path.join(data_root, name)
    ok, message = compare_with_sql(spark, stream_receipts(spark, tables), STREAM_RECEIPTS_SQL, tables)
    assert ok, message
