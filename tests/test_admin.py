"""Administration jobs, store lists and listing search against the rows of their tables."""

import json

import pyarrow.parquet as pq

from shelfwise.plans import admin, listings, stock


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def test_users_come_from_the_table(spark, sf001):
    users = rows(sf001, "users")
    audit = admin.access_audit(spark, sf001).collect()
    assert sorted((r.user_id, r.email) for r in audit) == sorted((u["user_id"], u["email"]) for u in users)
    tenants = {t["tenant_id"] for t in rows(sf001, "tenants")}
    listed = {r.user_id for r in admin.tenant_directory(spark, sf001).collect()} - {None}
    assert listed == {u["user_id"] for u in users if u["tenant_id"] in tenants}


def test_newest_connection_of_each_tenant(spark, sf001):
    newest = {}
    for c in sorted(rows(sf001, "connections"), key=lambda c: c["connection_id"]):
        newest[c["tenant_id"]] = c["connection_id"], c["account_id"], c["has_refresh_token"]
    got = admin.connection_health(spark, sf001).collect()
    assert len(got) == len(rows(sf001, "tenants")) and any(r.connected for r in got)
    for r in got:
        assert (r.connection_id, r.account_id, r.has_refresh_token) == newest.get(r.tenant_id, (None, None, None))


def test_runs_of_all_types(spark, sf001):
    runs = {r["run_id"]: r for r in rows(sf001, "runs")}
    got = admin.run_results(spark, sf001).collect()
    assert len(got) == len(runs) and len({r.type for r in got}) == 5
    for r in got:
        for field, value in json.loads(runs[r.run_id]["result_json"] or "{}").items():
            assert r[field] == value
    latest = {}
    for r in runs.values():
        if r["status"] == "SUCESSO":
            key = r["tenant_id"], r["type"]
            latest[key] = max(latest.get(key, (r["finished_at"], 0)), (r["finished_at"], r["run_id"]))
    last = admin.last_successful_runs(spark, sf001).collect()
    assert {(r.tenant_id, r.type): r.run_id for r in last} == {key: run for key, (_, run) in latest.items()}


def test_fetched_stores_and_items(spark, sf001):
    calls = sorted(rows(sf001, "marketplace_calls"), key=lambda c: c["call_id"])
    stores = {(w["tenant_id"], w["store_id"]): (w["description"], w["status"]) for w in rows(sf001, "warehouses")}
    first = {}
    for c in calls:
        for s in c["stores"] or ():
            if s["id"] is not None:
                stores[c["tenant_id"], s["id"]] = s["description"], s["status"]
        for k, item in enumerate(c["items"] or ()):
            if item:
                key = c["tenant_id"], item
                first[key] = min(first.get(key, c["page_offset"] + k), c["page_offset"] + k)
    got = stock.sync_warehouses(spark, sf001).collect()
    assert len(got) == len(stores)
    assert {(r.tenant_id, r.store_id): (r.description, r.status) for r in got} == stores
    found = listings.discover_item_ids(spark, sf001).collect()
    assert first and {(r.tenant_id, r.item_id): r.first_seen for r in found} == first
