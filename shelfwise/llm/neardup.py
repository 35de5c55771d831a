"""Groups of nearly equal documents: MinHash bands, sequential Bayesian pruning, exact verification.

A document is the set of its distinct shingles. Banded signatures propose pairs. The pairs' signatures are
compared batch by batch, and a pair goes as soon as its similarity is too unlikely to reach the threshold. The
full sets decide on the pairs that are left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.bloom import build_filter, passing
from shelfwise.llm.components import connected_components
from shelfwise.llm.words import let, text_words

# Two sets whose similarity is the threshold of 0.8 share no band with a probability of 3 in a million.
BANDS, ROWS = 32, 5
HASHES = BANDS * ROWS

# Hashes compared at a time, and the chance to lose a similar pair that each comparison may take.
BATCH = 32
MISS = 1e-7

# Most bytes of the filter that picks documents out of the corpus. A fuller one lets more others pass, but loses none.
FILTER_BYTES = 1 << 24

# Documents of a band that are compared with each other in full at a time.
BLOCK = 1024


def shingle_set(text: Column, size: int) -> Column:
    """Hashes of a text's distinct runs of `size` words, A-Z in lower case; of all words if there are fewer."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    hashes = F.transform(text_words(F.coalesce(lower, F.lit(""))), lambda w: F.xxhash64(w))

    def shingles(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(1)))
        runs = F.transform(starts, lambda h, i: F.xxhash64(h, *(F.get(words, i + k) for k in range(1, size))))
        return F.array_distinct(runs)

    return let(hashes, shingles)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def signatures(documents: DataFrame) -> DataFrame:
    """MinHash of shingle sets (doc_id, shingles): doc_id, n, digest of the set, signature and band keys.

    The signature has a byte for each hash function. Sets without shingles are left out.
    """
    draw = np.random.default_rng(7)
    factor = draw.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32) | np.uint32(1)
    shift = draw.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32)
    weights = draw.integers(0, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            values = _mixed(lists.values.to_numpy(zero_copy_only=False).view(np.uint64))
            ends = lists.offsets.to_numpy()
            n = np.diff(ends)
            low = np.empty((len(lists), HASHES), dtype=np.uint32)
            digests = []
            for k, (start, end) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
                own = values[start:end]
                digests.append(own.sum(dtype=np.uint64).tobytes() + _mixed(own).sum(dtype=np.uint64).tobytes())
                half = (own >> np.uint64(32)).astype(np.uint32)
                parts = [half[i : i + 4096] for i in range(0, len(half), 4096)]
                low[k] = reduce(np.minimum, ((x * factor + shift).min(axis=1) for x in parts))
            rows = low.reshape(len(lists), BANDS, ROWS).astype(np.uint64)
            keys = _mixed((rows * weights).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            bands = pa.ListArray.from_arrays(
                pa.array(np.arange(len(lists) + 1, dtype=np.int32) * BANDS), pa.array(keys.view(np.int64).ravel())
            )
            signature = pa.array([x.tobytes() for x in (low >> np.uint32(24) ^ low).astype(np.uint8)], pa.binary())
            columns = [batch.column(0), pa.array(n.astype(np.int64)), pa.array(digests, pa.binary()), signature, bands]
            yield pa.record_batch(columns, ["doc_id", "n", "digest", "signature", "bands"])

    schema = "doc_id long, n long, digest binary, signature binary, bands array<long>"
    return documents.where(F.size("shingles") > 0).mapInArrow(sign, schema)


def least_matches(threshold: float, miss: float = MISS) -> list[int]:
    """For each number of compared batches, the equal hashes below which a pair is pruned.

    With every similarity as likely beforehand, m equal hashes of n leave the probability of
    sum(C(n+1, i) t^i (1-t)^(n+1-i), i <= m) that the similarity is t or more.
    """
    bounds = []
    for n in range(BATCH, HASHES + 1, BATCH):
        below, m = 0.0, -1
        while below < miss:
            m += 1
            below += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        bounds.append(m)
    return bounds


def prune(pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b, signature_a, signature_b) whose similarity may reach the threshold."""
    bounds = least_matches(threshold)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, HASHES) for c in (2, 3)
            )
            alive, equal = np.arange(len(left)), np.zeros(len(left), dtype=np.int64)
            for k, bound in enumerate(bounds):
                own = slice(k * BATCH, (k + 1) * BATCH)
                equal[alive] += (left[alive, own] == right[alive, own]).sum(axis=1)
                alive = alive[equal[alive] >= bound]
            yield batch.select([0, 1]).take(pa.array(alive))

    return pairs.mapInArrow(compare, "a long, b long")


def sets_of(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The shingle sets (doc_id, shingles) of the documents with the given distinct ids.

    A Bloom filter of the ids drops most other documents before their texts are shuffled.
    """
    hashed = F.xxhash64("doc_id")
    wanted = build_filter(ids.select(hashed), ids.count(), 0.01, FILTER_BYTES)
    return passing(docs, hashed, wanted).join(ids, "doc_id").select("doc_id", shingle_set(F.col("text"), size).alias("shingles"))


def verify(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose shingle sets have at least `percent` of their union in common."""
    signature = nodes.select("id", "signature")
    signed = pairs.join(signature.withColumnsRenamed({"id": "a", "signature": "signature_a"}), "a")
    signed = signed.join(signature.withColumnsRenamed({"id": "b", "signature": "signature_b"}), "b")
    likely = prune(signed.select("a", "b", "signature_a", "signature_b"), percent / 100).checkpoint()
    needed = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = sets_of(docs, needed, size).checkpoint()
    both = likely.join(sets.withColumnsRenamed({"doc_id": "a", "shingles": "left"}), "a")
    both = both.join(sets.withColumnsRenamed({"doc_id": "b", "shingles": "right"}), "b")
    common = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - common
    return both.where(100 * common >= percent * union).select("a", "b")


def _likely(groups: np.ndarray, signed: np.ndarray, start: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different groups whose first document is one of 256, less those that pruning rules out."""
    a, b = np.nonzero(np.triu(groups[start : start + 256, None] != groups[None, :], start + 1))
    a, equal = a + start, np.zeros(len(a), dtype=np.int64)
    for k, bound in enumerate(least_matches(percent / 100)):
        own = slice(k * BATCH, (k + 1) * BATCH)
        equal += (signed[a, own] == signed[b, own]).sum(axis=1)
        a, b, equal = (x[equal >= bound] for x in (a, b, equal))
    return a, b


def compare_block(
    ids: np.ndarray, groups: np.ndarray, signed: np.ndarray, sets: list[np.ndarray], percent: int
) -> list[tuple[int, int]]:
    """Links between documents of different groups, no more than it takes to join the groups that are linked."""
    near = [_likely(groups, signed, start, percent) for start in range(0, len(ids), 256)]
    a, b = (np.concatenate(x) for x in zip(*near, strict=True))
    if not len(a):
        return []
    sizes = np.array([len(x) for x in sets])
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    shared = np.bincount(column) > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    for start in range(0, int(shared.sum()), 4096):
        own = (column >= start) & (column < start + 4096)
        held = np.zeros((len(sets), 4096), dtype=np.float32)
        held[row[own], column[own] - start] = 1
        common += held @ held.T
    found = common[a, b].astype(np.int64)
    near = 100 * found >= percent * (sizes[a] + sizes[b] - found)
    root = {int(g): int(g) for g in groups}
    links = []
    for i, j in zip(a[near].tolist(), b[near].tolist(), strict=True):
        x, y = (int(groups[k]) for k in (i, j))
        while root[x] != x:
            x = root[x]
        while root[y] != y:
            y = root[y]
        if x != y:
            root[max(x, y)] = min(x, y)
            links.append((int(ids[i]), int(ids[j])))
    return links


def compare_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) inside blocks; members (band, low, high, id, component, signature, shingles) come block by block."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        block = None

        def links() -> pa.RecordBatch:
            ids, groups, signed, sets = zip(*waiting, strict=True)
            signed = np.frombuffer(b"".join(signed), np.uint8).reshape(-1, HASHES)
            found = compare_block(np.array(ids), np.array(groups), signed, list(sets), percent)
            return pa.record_batch([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True)
            rest = (batch.column(c).to_pylist() for c in (3, 4, 5))
            sets = (x.values.to_numpy() for x in batch.column(6))
            for key, *row in zip(keys, *rest, sets, strict=True):
                if key != block and waiting:
                    yield links()
                    waiting = []
                block = key
                waiting.append(tuple(row))
        if waiting:
            yield links()

    return members.mapInArrow(compare, "a long, b long")


def _bands(nodes: DataFrame) -> DataFrame:
    return nodes.select(F.explode("bands").alias("band"), "id", "component")


def link_groups(nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The component of each linked node: (id, component).

    First each node is compared with the smallest id of every band it is in, which joins most of a group
    without comparing all its pairs. In bands whose nodes then still have several components, the nodes outside the
    largest component are compared with each other and with that component, in blocks. So a large group costs no more
    than its size for each block of strangers. Bands with the same nodes are compared once.
    """
    members = _bands(nodes.withColumn("component", F.col("id")))
    leaders = members.groupBy("band").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last")
    pairs = members.join(leaders, "band").where("a < id").select("a", F.col("id").alias("b")).distinct()
    links = verify(pairs, docs, nodes, size, percent).checkpoint()
    grouped = connected_components(links)

    named = nodes.join(grouped, "id", "left").withColumn("component", F.coalesce("component", "id"))
    members = _bands(named)
    mixed = members.groupBy("band").agg(
        F.min("component").alias("first"), F.max("component").alias("last"), F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("id")).alias("nodes"),
    )
    mixed = mixed.where("first < last").groupBy("n", "nodes").agg(F.min("band").alias("band"))
    members = members.join(mixed, "band").select("band", "id", "component", "n").checkpoint()
    per_component = members.groupBy("band", "n", "component").agg(F.count("*").alias("size"))
    largest = per_component.groupBy("band", "n").agg(F.max(F.struct("size", "component")).alias("main"))
    blocks = largest.select(
        "band", "main.component", F.ceil((F.col("n") - F.col("main.size")) / BLOCK).alias("rest"),
        F.ceil(F.col("main.size") / BLOCK).alias("main"))
    blocks = blocks.withColumnRenamed("component", "_main")
    in_main = F.col("component") == F.col("_main")
    own = F.when(in_main, F.col("rest") + F.pmod(F.xxhash64("id"), "main")).otherwise(F.pmod(F.xxhash64("id"), "rest"))
    others = F.sequence(F.lit(0), F.when(in_main, F.col("rest")).otherwise(F.col("rest") + F.col("main")) - 1)
    members = members.join(blocks, "band").withColumn("own", own)
    members = members.withColumn("other", F.explode(F.array_remove(others, F.col("own")))).select("band", "id", "component", "own", "other")
    sets = sets_of(docs, members.select(F.col("id").alias("doc_id")).distinct(), size).withColumnRenamed("doc_id", "id")
    members = members.join(nodes.select("id", "signature"), "id").join(sets, "id").select(
        "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        "id", "component", "signature", "shingles",
    )
    block = ["band", "low", "high"]
    more = compare_blocks(members.repartition(*block).sortWithinPartitions(*block), percent).checkpoint()
    return connected_components(links.union(more))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) by similarity of their word shingles.

    size: words in a shingle. percent: the least part of two sets' union that they must have in common.
    Returns doc_id, n_shingles, component_id (smallest doc_id that links lead to) and kept (the document is
    that one). Documents without words link to nothing. Rows with a NULL doc_id are alone: their component_id is
    NULL and they are kept. Rows with the same doc_id are one document and get one component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = signatures(docs.select("doc_id", shingle_set(F.col("text"), size).alias("shingles"))).checkpoint()
    nodes = signed.where("doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("signature").alias("signature"), F.first("bands").alias("bands")
    ).checkpoint()
    linked = link_groups(nodes, docs, size, percent)
    rows = signed.select("doc_id", "digest").join(nodes.select("digest", "id"), "digest")
    found = rows.join(linked, "id", "left").select("doc_id", F.coalesce("component", "id").alias("component"))
    named = found.groupBy("doc_id").agg(F.min("component").alias("component_id"))
    sizes = signed.groupBy("doc_id").agg(F.max("n").alias("n_shingles"))
    rated = docs.select("doc_id").join(named.join(sizes, "doc_id"), "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return rated.select(
        "doc_id",
        F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def keep_distinct(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one left of each group of near duplicates, the one with the smallest doc_id."""
    others = near_duplicates(docs, size, percent).where("not kept").select("doc_id").distinct()
    return docs.alias("all").join(others.alias("others"), F.col("all.doc_id") == F.col("others.doc_id"), "left_anti")
