"""The whole request log in seq order: creates, changes, imports, retirements and links that see each other.

Whether a SKU is active follows from its own requests, except that a retirement fails while listings link to it. What
a listing links to follows from its own requests and from creates that were accepted. So the one thing that must be
known beforehand is which retirements meet a link. Each pass takes that as given, works out every timeline with
windows, and finds anew which retirements meet a link. When a pass changes nothing, the result is that of applying the
requests one at a time: the first request for which it differed would have been decided from equal earlier ones.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import strip
from shelfwise.operators import commands, imports
from shelfwise.operators.commands import LINK_COLUMNS, SKU_COLUMNS, _first_reason, new_sku_id

SKU = ["tenant_id", "sku_id"]
ITEM = ["tenant_id", "item_id"]

# Events of links that were there before the first request.
START = -(2**63)

_EVENT = {
    "seq": "bigint", "record": "int", "tenant_id": "bigint", "kind": "string", "received_at": "timestamp",
    "sku_id": "bigint", "code": "string", "name": "string", "central_stock": "bigint", "min_stock": "bigint",
    "item_id": "string", "variation_id": "string", "early": "string", "late": "string",
}


class Replay(NamedTuple):
    outcomes: DataFrame  # a row for each request that changes the catalog, links or warehouse stock
    skus: DataFrame
    links: DataFrame
    stock: DataFrame
    outbox: DataFrame  # a message for each accepted stock setting


def _event(df: DataFrame, **columns: Column) -> DataFrame:
    given = {c: F.col(c) for c in df.columns} | columns
    return df.select(*(given.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in _EVENT.items()))


def _requests(cmds: DataFrame) -> DataFrame:
    """Requests as events, with the reasons that need no state: `early` ones come before `not_found`, `late` ones after."""
    def of(kind: str) -> DataFrame:
        return cmds.where(F.col("kind") == kind)

    bad = ~F.col("body_ok")
    gc, gm, central, minimum = (F.col(c) for c in ("given_central_stock", "given_min_stock", "central_stock", "min_stock"))
    created = _event(of("create_sku"), sku_id=F.lit(None), code=strip("code"), name=strip("name"), early=_first_reason(
        (bad | F.col("code").isNull() | F.col("name").isNull() | central.isNull() | minimum.isNull(), "invalid"),
        (strip("code") == "", "code_empty"), (minimum < 0, "min_negative"), (central < 0, "central_negative")))
    patched = _event(
        of("patch_sku"), early=_first_reason((bad | (gc & central.isNull()) | (gm & minimum.isNull()), "invalid")),
        late=_first_reason((gc & (central < 0), "central_negative"), (gm & (minimum < 0), "min_negative"),
                           (~gc & ~gm, "nothing_to_update")))
    limited = _event(of("set_min_stock"), central_stock=F.lit(None), early=_first_reason(
        (bad, "invalid"), (~gm, "min_required"), (minimum.isNull(), "invalid")))
    retired = _event(of("retire_sku"), central_stock=F.lit(None), min_stock=F.lit(None))
    no_item = _first_reason((bad | F.col("item_id").isNull(), "invalid"), (strip("item_id") == "", "item_required"))
    variation = F.when(F.col("variation_id") != "", strip("variation_id"))
    linked = _event(of("link_item"), item_id=strip("item_id"), variation_id=variation, early=no_item)
    unlinked = _event(of("unlink_item"), sku_id=F.lit(None), item_id=strip("item_id"), early=no_item)
    events = created
    for part in (patched, limited, retired, linked, unlinked):
        events = events.unionByName(part)
    return events


def _with_sku_ids(events: DataFrame, skus: DataFrame) -> DataFrame:
    """Give events that name a code the id of its SKU; a code without SKU gets a new id."""
    known = skus.select("tenant_id", "code", F.col("sku_id").alias("_known"))
    named = events.where("code is not null and early is null").join(known, ["tenant_id", "code"], "left")
    sku_id = F.coalesce("_known", new_sku_id(F.col("tenant_id"), F.col("code")))
    rest = events.where("code is null or early is not null")
    return named.withColumn("sku_id", sku_id).select(*_EVENT).unionByName(rest)


def _sku_timeline(events: DataFrame, meets_link: DataFrame) -> DataFrame:
    """Add to SKU events whether they are `accepted` and whether the SKU `existed`, active or not.

    events: with `was_active`, NULL if the SKU isn't in the catalog. meets_link: retirements (seq) that fail for a link.
    """
    order = Window.partitionBy(*SKU).orderBy("seq", "record")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    makes = F.col("kind").isin("create_sku", "import_apply")
    retires = (F.col("kind") == "retire_sku") & F.col("_meets").isNull()
    after = F.when(makes, True).when(retires, False)
    timed = events.join(meets_link.withColumn("_meets", F.lit(True)), "seq", "left").withColumn("_after", after)
    active = F.coalesce(F.last("_after", ignorenulls=True).over(before), "was_active", F.lit(False))
    existed = F.col("was_active").isNotNull() | F.coalesce(F.max(makes).over(before), F.lit(False))
    timed = timed.withColumns({"_active": active, "existed": existed})
    reason = (F.when(F.col("kind") == "import_apply", F.lit(None))
              .when(F.col("kind") == "create_sku", F.when(F.col("_active"), "code_exists"))
              .when(~F.col("_active"), "not_found")
              .when((F.col("kind") == "retire_sku") & F.col("_meets"), "has_links").otherwise(F.col("late")))
    return timed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop("_meets", "_active")


def _item_timeline(start: DataFrame, timeline: DataFrame, unlinks: DataFrame, offers: DataFrame) -> DataFrame:
    """What listings link to `before` and `after` each event: seq, tenant_id, item_id, kind, before, after.

    start: links of these listings at first. offers: listings that a create would link, if they have no link then.
    """
    link = F.struct("sku_id", "variation_id", "origin")
    accepted = timeline.where("accepted")
    manual = accepted.where("kind = 'link_item'").withColumn("origin", F.lit("MANUAL"))
    made = accepted.where("kind = 'create_sku'").select("seq")
    columns = ["seq", *ITEM, "kind"]
    events = start.select(F.lit(START).alias("seq"), *ITEM, F.lit("start").alias("kind"), link.alias("link"))
    events = events.unionByName(manual.select(*columns, link.alias("link")))
    events = events.unionByName(unlinks.select(*columns, F.lit(None).cast(events.schema["link"].dataType).alias("link")))
    events = events.unionByName(offers.join(made, "seq", "left_semi").select(*columns, link.alias("link")))

    # Offers only fill a gap: since the last event of another kind, the first link counts.
    order = Window.partitionBy(*ITEM).orderBy("seq")
    events = events.withColumn("_since", F.count_if(F.col("kind") != "create_sku").over(order))
    since = Window.partitionBy(*ITEM, "_since").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumn("after", F.first("link", ignorenulls=True).over(since))
    return events.withColumn("before", F.lag("after").over(order)).drop("link", "_since")


def _meeting_links(retires: DataFrame, items: DataFrame) -> DataFrame:
    """The retirements (seq) that come while a listing links to their SKU. retires: with n_fixed, links that never change."""
    moved = items.where(~F.col("before.sku_id").eqNullSafe(F.col("after.sku_id")))
    steps = moved.select("seq", "tenant_id", F.explode(F.array(
        F.struct(F.col("before.sku_id").alias("sku_id"), F.lit(-1).alias("step")),
        F.struct(F.col("after.sku_id").alias("sku_id"), F.lit(1).alias("step")))).alias("x"))
    steps = steps.select("seq", "tenant_id", "x.sku_id", "x.step", F.lit(None).cast("bigint").alias("n_fixed"))
    steps = steps.join(retires.select(*SKU).distinct(), SKU, "left_semi").select("seq", *SKU, "step", "n_fixed")
    both = steps.unionByName(retires.select("seq", *SKU, F.lit(0).alias("step"), "n_fixed"))
    so_far = F.sum("step").over(Window.partitionBy(*SKU).orderBy("seq"))
    return both.withColumn("n", so_far + F.col("n_fixed")).where("n > 0").select("seq")


def replay_requests(cmds: DataFrame, skus: DataFrame, links: DataFrame, listings: DataFrame,
                    stock: DataFrame, warehouses: DataFrame) -> Replay:
    """Apply all requests in seq order, records of an upload in their order.

    outcomes: seq, tenant_id, kind, outcome, reason, sku_id, item_id, linked (listings that a create linked), and
    inserted, updated and ignored (records of an import). Each request is validated as when its kind runs alone.
    """
    uploads = imports.profiled_uploads(cmds.where("kind = 'import_apply'")).checkpoint()
    records = imports.validated_records(imports.read_sku_rows(cmds, uploads)).join(cmds.select("seq", "received_at"), "seq")
    events = _requests(cmds).unionByName(_event(records, early=F.col("error")))
    state = skus.select(*SKU, F.col("active").alias("was_active"))
    events = _with_sku_ids(events, skus).join(state, SKU, "left").checkpoint()
    stateful = events.where("early is null")
    on_skus, unlinks = stateful.where("kind != 'unlink_item'"), stateful.where("kind = 'unlink_item'")

    offers = on_skus.where("kind = 'create_sku'").select("seq", "tenant_id", "kind", "sku_id", F.col("code").alias("seller_sku"))
    offers = offers.join(listings.select(*ITEM, "seller_sku"), ["tenant_id", "seller_sku"]).select(
        "seq", *ITEM, "kind", "sku_id", F.lit(None).cast("string").alias("variation_id"), F.lit("AUTO").alias("origin"))
    offers = offers.checkpoint()
    named = stateful.where("item_id is not null").select(*ITEM).union(offers.select(*ITEM)).distinct()
    start = links.join(named, ITEM, "left_semi").checkpoint()
    retires = on_skus.where("kind = 'retire_sku'").select("seq", *SKU)
    fixed = links.join(retires, SKU, "left_semi").join(named, ITEM, "left_anti").groupBy(*SKU).agg(F.count("*").alias("n_fixed"))
    retires = retires.join(fixed, SKU, "left").fillna(0, "n_fixed").checkpoint()

    meets_link = retires.where("n_fixed > 0").select("seq")
    while True:
        timeline = _sku_timeline(on_skus, meets_link)
        items = _item_timeline(start, timeline, unlinks, offers)
        found = _meeting_links(retires, items).checkpoint()
        if found.exceptAll(meets_link).union(meets_link.exceptAll(found)).isEmpty():
            break
        meets_link = found
    timeline, items = timeline.checkpoint(), items.checkpoint()

    setting = commands.set_warehouse_stock(cmds, stock, warehouses)
    return Replay(
        _outcomes(events, uploads, timeline, items, setting.outcomes), _skus_after(skus, timeline),
        _links_after(links, named, items), setting.stock, setting.outbox)


def _outcomes(events: DataFrame, uploads: DataFrame, timeline: DataFrame, items: DataFrame, stock: DataFrame) -> DataFrame:
    had_link = items.where("kind in ('link_item', 'unlink_item')").select(
        "seq", F.col("before").isNotNull().alias("had_link"))
    linked = items.where("kind = 'create_sku' and before is null").groupBy("seq").agg(F.count("*").alias("linked"))
    decided = timeline.where("kind != 'import_apply'").select("seq", F.col("reason").alias("_reason"), "existed")
    single = events.where("kind != 'import_apply'").join(decided, "seq", "left").join(had_link, "seq", "left")
    single = single.join(linked, "seq", "left")
    unlinked = (F.col("kind") == "unlink_item") & ~F.coalesce("had_link", F.lit(False))
    reason = F.coalesce("early", "_reason", F.when(unlinked, "not_linked"))
    kind, had = F.col("kind"), F.coalesce("had_link", F.lit(False))
    outcome = (F.when(F.col("reason").isNotNull(), "REJECTED")
               .when(kind == "create_sku", F.when(F.col("existed"), "REACTIVATED").otherwise("CREATED"))
               .when(kind == "retire_sku", "RETIRED").when(kind == "unlink_item", "UNLINKED")
               .when(kind == "link_item", F.when(had, "UPDATED").otherwise("LINKED")).otherwise("UPDATED"))
    new_links = F.when((kind == "create_sku") & F.col("reason").isNull(), F.coalesce("linked", F.lit(0)))
    none = F.lit(None).cast("bigint")
    rows = single.withColumn("reason", reason).select(
        "seq", "tenant_id", "kind", outcome.alias("outcome"), "reason", "sku_id", "item_id", new_links.alias("linked"),
        none.alias("inserted"), none.alias("updated"), none.alias("ignored"))

    applied = timeline.where("kind = 'import_apply'").groupBy("seq").agg(
        F.count_if(~F.col("existed")).alias("inserted"), F.count_if("existed").alias("updated"))
    ignored = events.where("kind = 'import_apply' and early is not null").groupBy("seq").agg(F.count("*").alias("ignored"))
    accepted = F.col("verdict") == "accepted"
    counts = (F.when(accepted, F.coalesce(c, F.lit(0))).alias(c) for c in ("inserted", "updated", "ignored"))
    files = uploads.join(applied, "seq", "left").join(ignored, "seq", "left").select(
        "seq", "tenant_id", "kind", F.when(accepted, "IMPORTED").otherwise("REJECTED").alias("outcome"),
        F.when(~accepted, F.col("verdict")).alias("reason"), none.alias("sku_id"),
        F.lit(None).cast("string").alias("item_id"), none.alias("linked"), *counts)
    settings = stock.select(
        "seq", "tenant_id", F.lit("set_stock").alias("kind"), "outcome", "reason", none.alias("sku_id"),
        F.lit(None).cast("string").alias("item_id"), *(none.alias(c) for c in ("linked", "inserted", "updated", "ignored")))
    return rows.unionByName(files).unionByName(settings)


def _skus_after(skus: DataFrame, timeline: DataFrame) -> DataFrame:
    """The catalog after the log: each column as the last accepted request that gave it left it."""
    at = F.struct("seq", "record")
    given = ["code", "name", "central_stock", "min_stock"]
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), at)).alias(f"_{c}") for c in given]
    changes = timeline.where("accepted and kind != 'link_item'").groupBy(*SKU).agg(
        *last, F.max_by("_after", F.when(F.col("_after").isNotNull(), at)).alias("_active"),
        F.max_by("received_at", at).alias("_updated_at"))
    both = skus.join(changes, SKU, "full_outer")
    return both.select(*(F.coalesce(f"_{c}", c).alias(c) if c not in SKU else F.col(c) for c in SKU_COLUMNS))


def _links_after(links: DataFrame, named: DataFrame, items: DataFrame) -> DataFrame:
    """The links after the log; only listings that a request names can have changed."""
    kept = links.join(named, ITEM, "left_anti").select(*LINK_COLUMNS)
    last = items.groupBy(*ITEM).agg(F.max_by(F.struct("after"), "seq")["after"].alias("link"))
    return kept.unionByName(last.where("link is not null").select(*ITEM, "link.*").select(*LINK_COLUMNS))
