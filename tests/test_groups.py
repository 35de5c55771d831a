"""Groups of SKUs that sell the same products."""

import random

from shelfwise.operators.groups import lowest_connected, shared_product_groups
from shelfwise.schemas import schema


def test_groups_through_chains(spark):
    names = {t: spark.createDataFrame([], schema(t)).columns for t in ("links", "listings")}

    def table(name, rows):
        return spark.createDataFrame([tuple(row.get(c) for c in names[name]) for row in rows], schema(name))

    sold = [(1, 10, "x"), (1, 11, "x"), (1, 11, "y"), (1, 12, "y"), (1, 12, "y"), (1, 13, "z"), (1, 14, None),
            (1, 15, None), (1, 16, ""), (1, 17, ""), (1, 18, "X"), (2, 20, "x"), (2, 21, "w"), (2, 22, "w")]
    items = [{"tenant_id": t, "sku_id": s, "item_id": f"i{k}", "user_product_id": p} for k, (t, s, p) in enumerate(sold)]
    found = shared_product_groups(table("links", items), table("listings", items))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 10, 10, 3, 2), (1, 11, 10, 3, 2), (1, 12, 10, 3, 2), (2, 21, 21, 2, 1), (2, 22, 21, 2, 1)]


def test_long_chains_and_random_graphs(spark):
    rng = random.Random(2)
    chain = list(range(60))
    rng.shuffle(chain)
    pairs = [(1, *pair) for pair in zip(chain, chain[1:])]
    pairs += [(2, rng.randrange(80), rng.randrange(80)) for _ in range(50)]
    edges = [(t, max(a, b), min(a, b)) for t, a, b in pairs if a != b]
    lowest = {(t, x): x for t, *ends in edges for x in ends}
    for _ in range(80):
        for t, a, b in edges:
            lowest[t, a] = lowest[t, b] = min(lowest[t, a], lowest[t, b])
    got = lowest_connected(spark.createDataFrame(edges, "tenant_id long, sku_id long, lower long")).collect()
    assert {(r.tenant_id, r.sku_id): r.lower for r in got} == {k: v for k, v in lowest.items() if v != k[1]}
    assert len(got) == len({(r.tenant_id, r.sku_id) for r in got})
