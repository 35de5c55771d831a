"""Merkle manifest of a dataset: one digest vouches for every document, and short proofs tell which ones changed.

Documents are leaves, in order of their ids within groups. Each run of 8 nodes is hashed into a parent until a group
has one node, its subroot. The subroots, in order of their groups, are hashed into the root in the same way.

The tree is stored in blocks of 512 nodes. A block keeps each of its levels as one string of digests, so parents are
hashes of fixed-width substrings, and what a node's proof needs at a level stands on both sides of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Nodes that become one parent, digits of a digest, and levels and nodes of a block.
WIDTH = 8
DIGITS = 64
LEVELS = 3
BLOCK = WIDTH**LEVELS

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class Manifest(NamedTuple):
    leaves: DataFrame  # a row for each document: id, group, place in the group from 0, leaf digest
    blocks: DataFrame  # a row for 512 leaves: group, block, level_0 to level_2, size, above, subroot, root


def leaf_digest(fields: Sequence[str]) -> Column:
    """SHA-256 over the fields in order: `-` for NULL, else the number of UTF-8 bytes, a colon and the value."""

    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def _in_order(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `place`, from 0 in each group by `order`, and the group's `size`.

    Rows are dealt out by ranges of (group, order), so a group may lie in many partitions. Only the number of rows
    that each partition holds of a group is added up across partitions.
    """
    keys = [F.col("group").asc_nulls_first(), *(F.col(c).asc_nulls_first() for c in order)]
    dealt = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
    row = F.monotonically_increasing_id()
    dealt = dealt.withColumns({"row": row, "part": F.shiftright(row, 33)}).checkpoint()
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = dealt.groupBy("group", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    parts = parts.select(
        F.col("group").alias("_group"), F.col("part").alias("_part"),
        (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(group).alias("size"),
    )
    same = (F.col("part") == F.col("_part")) & F.col("group").eqNullSafe(F.col("_group"))
    placed = dealt.join(parts, same).withColumn("place", F.col("row") + F.col("shift"))
    return placed.drop("row", "part", "shift", "_group", "_part")


def _parents(level: str) -> Column:
    """The digests of a level's runs of 8 nodes, as one string."""
    run = WIDTH * DIGITS
    starts = F.sequence(F.lit(1), F.greatest(F.length(level), F.lit(1)), F.lit(run))
    return F.array_join(F.transform(starts, lambda k: F.sha2(F.substring(F.col(level), k, F.lit(run)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (group, place, size, digest) in blocks, with the levels that the block has and its `top` digest.

    A level has parents as long as the whole group has more than one node there.
    """
    members = F.array_sort(F.collect_list(F.struct("place", "digest")))
    blocks = nodes.groupBy("group", F.floor(F.col("place") / BLOCK).alias("block"), "size").agg(
        F.array_join(F.transform(members, lambda x: x["digest"]), "").alias("level_0")
    )
    for k in range(LEVELS):
        blocks = blocks.withColumn(f"level_{k + 1}", F.when(F.col("size") > WIDTH**k, _parents(f"level_{k}")))
    tops = [F.col(f"level_{k}") for k in range(LEVELS, -1, -1)]
    return blocks.withColumn("top", F.coalesce(*tops)).drop(f"level_{LEVELS}")


def _flanks(place: Column) -> Column:
    """The siblings of a block's node on each level, as pairs of strings: those to its left and to its right."""
    found = []
    for k in range(LEVELS):
        own = F.floor(place / WIDTH**k).cast("int")
        within = own % WIDTH
        left = F.substring(F.col(f"level_{k}"), (own - within) * DIGITS + 1, within * DIGITS)
        right = F.substring(F.col(f"level_{k}"), (own + 1) * DIGITS + 1, (WIDTH - 1 - within) * DIGITS)
        found.append(F.when(F.col("size") > WIDTH**k, F.struct(left.alias("left"), right.alias("right"))))
    return F.filter(F.array(*found), lambda x: x.isNotNull())


def _tree(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The tiers of blocks over nodes, each made from the tops of the one before; the last has a block per group."""
    tiers = [_blocks(nodes).checkpoint()]
    while largest > BLOCK:
        largest = -(-largest // BLOCK)
        size = F.ceil(F.col("size") / BLOCK).alias("size")
        tiers.append(_blocks(tiers[-1].select("group", F.col("block").alias("place"), size, F.col("top").alias("digest")))
                     .checkpoint())
    return tiers


def _with_paths(tiers: list[DataFrame], last: DataFrame) -> DataFrame:
    """The lowest blocks with `above`, the siblings from their top upwards; `last` has those of each group's subroot."""
    same_group = F.col("group").eqNullSafe(F.col("_group"))
    above = last.withColumn("_block", F.lit(0).cast("long"))
    for tier in reversed(tiers[1:]):
        known = tier.join(above, same_group & (F.col("block") == F.col("_block")))
        child = F.explode(F.sequence(F.lit(0), (F.length("level_0") / DIGITS).cast("int") - 1))
        known = known.withColumn("child", child)
        above = known.select(
            "_group", "subroot", "root", F.concat(_flanks(F.col("child")), "above").alias("above"),
            (F.col("block") * BLOCK + F.col("child")).alias("_block"),
        )
    return tiers[0].join(above, same_group & (F.col("block") == F.col("_block"))).drop("_group", "_block", "top")


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("size")).first()[0] or 0


def build(
    docs: DataFrame, group: str = "lang", key: str = "doc_id", fields: Sequence[str] = DOCUMENT_FIELDS
) -> Manifest:
    """The manifest of documents, over the given fields; other columns don't count.

    Within a group, leaves follow `key`, NULL first. Rows with equal keys follow each other by their digests, so
    the root doesn't depend on the order of rows or files. NULL is a group of its own and comes first. A single
    leaf is its group's subroot, and a single subroot is the root. Without documents both tables are empty.
    """
    leaves = docs.select(F.col(key).alias("id"), F.col(group).alias("group"), leaf_digest(fields).alias("digest"))
    leaves = _in_order(leaves.checkpoint(), ["id", "digest"]).checkpoint()
    tiers = _tree(leaves, _largest(leaves))

    subroots = tiers[-1].select(F.lit(0).alias("group"), F.col("group").alias("name"), F.col("top").alias("digest"))
    subroots = _in_order(subroots, ["name"]).checkpoint()
    trunk = _tree(subroots, _largest(subroots))
    none = F.array().cast("array<struct<left:string,right:string>>")
    ends = trunk[-1].select(F.col("group").alias("_group"), F.col("top").alias("root"), none.alias("above"))
    trunk = _with_paths(trunk, ends.withColumn("subroot", F.lit(None).cast("string"))).drop("subroot", "group")
    named = subroots.select("name", F.col("digest").alias("subroot"), "place")
    paths = named.join(trunk, F.floor(F.col("place") / BLOCK) == F.col("block")).select(
        F.col("name").alias("_group"), "subroot", "root",
        F.concat(_flanks(F.col("place") % BLOCK), "above").alias("above"),
    )
    return Manifest(leaves.select("id", "group", "place", "digest"), _with_paths(tiers, paths.checkpoint()))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings of its path."""
    return F.aggregate(path, leaf, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def audit(
    docs: DataFrame, manifest: Manifest, key: str = "doc_id", fields: Sequence[str] = DOCUMENT_FIELDS
) -> DataFrame:
    """Hold documents as they are now against a manifest made earlier: a row for each document of the manifest.

    Returns the key, leaf, subroot, root, proof_sha256 (digest of all siblings, from the leaf up and left to right),
    folded_root (where the present document leads with those siblings) and verified (it is the root). A document
    that is gone has a NULL folded_root and isn't verified. Documents that the manifest doesn't know are left out.
    Of rows that share a key, each one that is still there unchanged is verified.
    """
    now = docs.select(F.col(key).alias("_id"), leaf_digest(fields).alias("_digest")).checkpoint()
    same = F.col("id").eqNullSafe(F.col("_id"))
    kept = now.distinct().withColumn("kept", F.lit(True))
    found = manifest.leaves.join(kept, same & (F.col("digest") == F.col("_digest")), "left").drop("_id", "_digest")
    changed = found.where("kept is null").join(now.groupBy("_id").agg(F.min("_digest").alias("now")), same, "left")
    found = found.where("kept").select("id", "group", "place", "digest", F.col("digest").alias("now")).unionByName(
        changed.select("id", "group", "place", "digest", "now"))

    node = F.struct((F.col("place") % BLOCK).cast("int").alias("place"), "id", "digest", "now")
    members = found.groupBy(F.col("group").alias("_group"), F.floor(F.col("place") / BLOCK).alias("_block")).agg(
        F.collect_list(node).alias("nodes"))
    blocks = manifest.blocks.join(
        members, F.col("group").eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_block")))

    def checked(x: Column) -> Column:
        def of(path: Column) -> Column:
            siblings = F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")
            return F.struct(
                x["id"].alias(key), x["digest"].alias("leaf"), F.sha2(siblings, 256).alias("proof_sha256"),
                fold(x["now"], path).alias("folded_root"))

        return F.get(F.transform(F.array(F.concat(_flanks(x["place"]), F.col("above"))), of), F.lit(0))

    rows = blocks.select("subroot", "root", F.explode(F.transform("nodes", checked)).alias("x"))
    verified = F.coalesce(F.col("x.folded_root") == F.col("root"), F.lit(False)).alias("verified")
    return rows.select(f"x.{key}", "x.leaf", "subroot", "root", "x.proof_sha256", "x.folded_root", verified)
