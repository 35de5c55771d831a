"""Mixing of sources to target weights by pivotal rounding of copy numbers.

Each source gets a target in words and each of its documents the same fractional number of copies. Groups of
documents turn the fractions into whole numbers: two documents at a time pass words to each other until one has
a whole number, so a group keeps its total and ends with one fraction. A tree of such groups settles the rest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.words import WORD

# No source is taken more often than this.
MAX_COPIES = 3

# Documents that a group rounds, about.
GROUP_SIZE = 1024

# Shares this near to a whole number are whole.
ROUNDING_ERROR = 1e-9


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame) -> DataFrame:
    """Add `target` to sources (source, source_size): their share of all words by weights 1, 2, 3, 1, ...

    Sources count in code point order, NULL last. A target stops at MAX_COPIES times the source's size, and the
    others share the excess by weight. `sources` has a row for each source and is read several times.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("_weight", place % 3 + 1).checkpoint()
    most = MAX_COPIES * F.col("source_size")
    level, capped, before = 0.0, F.lit(False), -1
    while True:
        sums = sources.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(capped, most)).alias("taken"),
            F.sum(F.when(~capped, F.col("_weight"))).alias("weight"),
            F.count(F.when(capped, 1)).alias("n"),
        ).first()
        if sums["n"] == before or not sums["weight"]:
            break
        level, before = (sums["total"] - (sums["taken"] or 0)) / sums["weight"], sums["n"]
        capped = most < level * F.col("_weight")
    target = F.least(level * F.col("_weight"), most.cast("double"))
    return sources.withColumn("target", target).drop("_weight")


def settle(mass: np.ndarray, share: np.ndarray, rng: np.random.Generator) -> None:
    """Make all but one of the shares 0 or 1, in place, without changing the sum of mass * share."""
    draws = rng.random(len(mass)).tolist()
    held, masses, shares = -1, mass.tolist(), share.tolist()
    for k, p in enumerate(shares):
        if not 0 < p < 1:
            continue
        if not masses[k]:
            shares[k] = float(draws[k] < p)
            continue
        if held < 0:
            held = k
            continue
        a, b, q = masses[held], masses[k], shares[held]
        gain, loss = min((1 - q) * a, p * b), min(q * a, (1 - p) * b)
        if draws[k] * (gain + loss) < loss:  # words pass from k to the held one
            if (1 - q) * a <= p * b:
                shares[held], shares[k], held = 1.0, p - gain / b, k
            else:
                shares[held], shares[k] = q + gain / a, 0.0
        elif q * a <= (1 - p) * b:
            shares[held], shares[k], held = 0.0, p + loss / b, k
        else:
            shares[held], shares[k] = q - loss / a, 1.0
        if min(shares[held], 1 - shares[held]) < ROUNDING_ERROR:
            shares[held], held = float(round(shares[held])), -1
    share[:] = shares


def settle_last(mass: np.ndarray, share: np.ndarray) -> None:
    """Settle the one open share of a source, with the change of another document that comes nearest to the total."""
    left = np.flatnonzero((share > 0) & (share < 1))
    if not len(left):
        return
    k = left[0]
    change = np.where(share == 0, mass, -mass).astype(float)
    change[k] = 0
    best = None
    for whole in (0.0, 1.0):
        missing = (share[k] - whole) * mass[k]
        other = int(np.abs(missing - change).argmin())
        found = (abs(missing - change[other]), whole, other)
        best = min(best or found, found)
    _, whole, other = best
    share[k] = whole
    if other != k:
        share[other] = 1 - share[other]


def round_group(group: pd.DataFrame) -> pd.DataFrame:
    """Settle the items of a group but for one; the only group of a source settles them all."""
    group = group.sort_values("key", ignore_index=True)
    mass, share = group["mass"].to_numpy(), group["share"].to_numpy().copy()
    settle(mass, share, np.random.default_rng(int(group["key"].iloc[0]) & (1 << 63) - 1))
    if group["parts"].iloc[0] <= 1:
        settle_last(mass, share)
    return group.assign(share=share)


def round_shares(items: DataFrame) -> DataFrame:
    """Turn the `share` of items (source, key, mass, share, parts) into 0 or 1, keeping each source's total mass.

    parts: the number of groups in which the source's items are rounded first. What each group leaves open is
    rounded by a smaller number of groups, until a source has one. The same items give the same result.
    """
    settled = None
    while True:
        part = F.pmod(F.xxhash64("key"), F.col("parts"))
        rounded = items.groupBy("source", part).applyInPandas(round_group, items.schema).checkpoint()
        whole = rounded.where("share in (0, 1)").select("source", "key", "share")
        settled = settled.union(whole) if settled else whole
        items = rounded.where("share not in (0, 1)").withColumn("parts", F.ceil(F.col("parts") / GROUP_SIZE))
        if items.isEmpty():
            return settled


def mix_sources(docs: DataFrame) -> DataFrame:
    """Add size, source_size, target and copies to documents (doc_id, text, source).

    size and source_size are in words, target is what the mix should take from the source, and copies says how
    often it takes the document: 0 to MAX_COPIES. Rows with the same doc_id, text and source are copied alike.
    Documents without words are copied by chance at their source's rate. Columns with these names are replaced.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    items = docs.select("source", key, word_count(F.col("text")).alias("size")).groupBy("source", "key").agg(
        F.first("size").alias("size"), F.sum("size").cast("double").alias("mass")
    ).checkpoint()
    sources = items.groupBy("source").agg(
        F.sum("mass").cast("long").alias("source_size"), F.ceil(F.count("*") / GROUP_SIZE).alias("parts")
    )
    sources = source_targets(sources)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = items.alias("i").join(sources.alias("s"), F.col("i.source").eqNullSafe(F.col("s.source")))
    rated = rated.select("i.*", "source_size", "target", "parts", rate.alias("rate"))
    open_shares = rated.select("source", "key", "mass", (F.col("rate") % 1).alias("share"), "parts")
    settled = round_shares(open_shares)
    same = F.col("rated.source").eqNullSafe(F.col("settled.source")) & (F.col("rated.key") == F.col("settled.key"))
    decided = rated.alias("rated").join(settled.alias("settled"), same).select(
        "rated.source", "rated.key", "size", "source_size", "target",
        (F.floor("rate") + F.col("share")).cast("int").alias("copies"),
    )
    rows = docs.select(F.struct("*").alias("row"), key)
    same = F.col("row.source").eqNullSafe(F.col("decided.source")) & (F.col("rows.key") == F.col("decided.key"))
    own = [F.col(f"row.`{c}`") for c in docs.drop("size", "source_size", "target", "copies").columns]
    mixed = rows.alias("rows").join(decided.alias("decided"), same)
    return mixed.select(*own, "size", "source_size", "target", "copies")


def take_mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source")
    mixed = mix_sources(rows).where("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
