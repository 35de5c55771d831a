"""Removal of long byte strings that occur more than once, within a document or across documents.

Texts are cut where a content hash changes, so that equal strings of the searched length always lie in pieces with
the same anchor. Anchors that occur once need no further look, and pieces that are equal as a whole are repeated as
a whole. The others go to shards by anchor, and suffix arrays find the repeated strings of each shard. An anchor
with very many pieces is spread over several shards, whose open strings are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.suffixes import repeated_starts
from shelfwise.llm.words import let

# Bytes of the strings that an anchor is chosen from.
GRAM = 32

# Text that a suffix array covers, and pieces of an anchor that share a shard, at most.
SHARD_BYTES, SHARD_PIECES = 1 << 21, 4096

_draw = np.random.default_rng(11)
_BYTE = _draw.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = _draw.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def window_hashes(text: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size, the hashes of the `size` bytes from each position on. All sizes but the last are powers of 2."""
    found, hashes, size, level = {}, _BYTE[text], 1, 0
    powers = {}
    while size <= max(sizes):
        powers[size] = hashes
        if size in sizes:
            found[size] = hashes
        if size * 2 > max(sizes):
            break
        hashes = hashes[:-size] * _FACTOR[level] + hashes[size:]
        size, level = size * 2, level + 1
    for wanted in set(sizes) - set(found):
        count = len(text) - wanted + 1
        total, at = np.zeros(count, dtype=np.uint64), 0
        for size in sorted(powers, reverse=True):
            if wanted - at >= size:
                total = total * _FACTOR[level] + powers[size][at : at + count]
                at += size
        found[wanted] = total
    return [found[size] for size in sizes]


def sliding_least(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest of the `width` values from each position on, and where it stands first."""
    places = np.arange(len(values), dtype=np.int32)

    def joined(values: np.ndarray, places: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        left, right = values[: len(values) - step], values[step:]
        return np.minimum(left, right), np.where(right < left, places[step:], places[: len(places) - step])

    size = 1
    while size * 2 <= width:
        values, places = joined(values, places, size)
        size *= 2
    return joined(values, places, width - size)


def cut_pieces(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut texts that stand in a row and end at `ends`: anchor, digest, first, count and again for each piece.

    A piece is a stretch of positions, each the start of `length` bytes inside its text, that share their anchor.
    again: the anchor stands there more than once, so that the piece alone may hold a string twice.
    """
    if len(text) < length:
        return tuple(np.zeros(0, dtype=kind) for kind in (np.uint64, np.uint64, np.int64, np.int64, bool))
    grams, windows = window_hashes(text, (GRAM, length))
    grams = (grams ^ grams >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    anchors, places = sliding_least(grams, length - GRAM + 1)
    count = len(anchors)
    texts = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    inside = texts[:count] == texts[length - 1 :]
    fresh = np.ones(count, dtype=bool)
    fresh[1:] = (anchors[1:] != anchors[:-1]) | (texts[1:count] != texts[: count - 1]) | ~inside[:-1]
    starts = np.flatnonzero(fresh | ~inside)
    sizes = np.diff(starts, append=count)
    own = inside[starts]
    starts, sizes = starts[own], sizes[own]
    again = places[starts] != places[starts + sizes - 1]
    # Cut again so that a piece's first and last string cover it, and their hashes tell its content.
    parts = -(-sizes // length)
    turn = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    firsts = np.repeat(starts, parts) + turn * length
    sizes = np.minimum(np.repeat(sizes, parts) - turn * length, length)
    digests = (windows[firsts] * _FACTOR[60] + windows[firsts + sizes - 1]) * _FACTOR[61] + sizes.astype(np.uint64)
    return anchors[firsts], digests, firsts, sizes, np.repeat(again, parts)


def find_pieces(docs: DataFrame, length: int) -> DataFrame:
    """The pieces of documents (key, text): key, anchor, digest, first, n (positions) and again, by the text's bytes."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0).to_numpy(), batch.column(1)
            data = [(x.as_py() or "").encode() for x in texts]
            ends = np.cumsum([len(x) for x in data])
            done = 0
            while done < len(data):  # a few MB at a time
                upto = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + SHARD_BYTES)))
                own = ends[done:upto] - (ends[done - 1] if done else 0)
                text = np.frombuffer(b"".join(data[done:upto]), dtype=np.uint8)
                anchors, digests, firsts, sizes, again = cut_pieces(text, own, length)
                doc = np.searchsorted(own, firsts, side="right")
                columns = [keys[done:upto][doc], anchors.view(np.int64), digests.view(np.int64)]
                columns += [firsts - np.append(0, own)[doc], sizes, again]
                yield pa.record_batch([pa.array(c) for c in columns], names)
                done = upto

    names = ["key", "anchor", "digest", "first", "n", "again"]
    schema = "key long, anchor long, digest long, first long, n long, again boolean"
    return docs.select("key", "text").mapInArrow(find, schema)


def _runs(marked: np.ndarray) -> list[dict[str, int]]:
    """The stretches of true values."""
    edges = np.flatnonzero(np.diff(marked.astype(np.int8), prepend=0, append=0))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2], strict=True)]


_RUNS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
_STRINGS = pa.list_(pa.struct([("at", pa.int64()), ("hash", pa.int64())]))


def search_shards(pieces: DataFrame, length: int) -> DataFrame:
    """The repeated positions of pieces (anchor, shard, shards, digest, data), sorted by anchor and shard.

    Returns anchor, shards, digest and runs. For anchors with several shards, strings has the place and hash of
    each different string, to be compared with the other shards.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        size = 0

        def result() -> pa.RecordBatch:
            anchors, _, shards, digests, data = zip(*waiting, strict=True)
            sizes = np.array([len(x) for x in data])
            firsts, counts = np.cumsum(sizes) - sizes, sizes - length + 1
            text = np.frombuffer(b"".join(data), dtype=np.uint8)
            found = repeated_starts(text, firsts, counts, length)
            runs = [_runs(found[a : a + n]) for a, n in zip(firsts, counts, strict=True)]
            strings = [None] * len(data)
            if max(shards) > 1:
                hashes = window_hashes(text, (length,))[0].view(np.int64)
                seen: set[int] = set()
                for k in np.flatnonzero(np.array(shards) > 1):
                    own = hashes[firsts[k] : firsts[k] + counts[k]].tolist()
                    strings[k] = [{"at": at, "hash": x} for at, x in enumerate(own) if x not in seen]
                    seen.update(own)
            columns = [pa.array(anchors), pa.array(shards), pa.array(digests)]
            columns += [pa.array(runs, _RUNS), pa.array(strings, _STRINGS)]
            return pa.record_batch(columns, ["anchor", "shards", "digest", "runs", "strings"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > SHARD_BYTES and row[:2] != waiting[-1][:2]:
                    yield result()
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[4])
        if waiting:
            yield result()

    run, string = "struct<first: long, last: long>", "struct<at: long, hash: long>"
    schema = f"anchor long, shards long, digest long, runs array<{run}>, strings array<{string}>"
    return pieces.select("anchor", "shard", "shards", "digest", "data").mapInArrow(search, schema)


def merge_shards(found: DataFrame) -> DataFrame:
    """The strings that several shards of an anchor hold: anchor, digest and runs of single positions.

    The strings are dealt to as many groups as the anchor has shards, and look for their equals by binary search.
    """

    def search(group: pd.DataFrame) -> pd.DataFrame:
        own = group["hash"].to_numpy()
        ordered = np.sort(own)
        copies = np.searchsorted(ordered, own, side="right") - np.searchsorted(ordered, own, side="left")
        return group.loc[copies > 1, ["anchor", "digest", "at"]]

    strings = found.where("shards > 1").select("anchor", "shards", "digest", F.inline("strings"))
    part = F.pmod("hash", "shards")
    places = strings.groupBy("anchor", part).applyInPandas(search, "anchor long, digest long, at long")
    run = F.struct(F.col("at").alias("first"), F.col("at").alias("last"))
    return places.select("anchor", "digest", F.array(run).alias("runs"))


def _shards(pieces: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """The text of pieces (anchor, digest, key, first, n), in the order that search_shards takes."""
    many = pieces.groupBy("anchor").agg(F.ceil(F.count("*") / SHARD_PIECES).alias("shards")).where("shards > 1")
    placed = pieces.join(many, "anchor", "left").withColumn("shards", F.coalesce("shards", F.lit(1)))
    place = F.struct("anchor", F.pmod("digest", "shards").alias("shard"), "shards", "digest", "first", "n")
    by_text = placed.groupBy("key").agg(F.collect_list(place).alias("places")).join(docs.select("key", "text"), "key")

    def with_data(data: Column) -> Column:
        return F.transform(
            "places",
            lambda p: F.struct(
                *(p[c].alias(c) for c in ("anchor", "shard", "shards", "digest")),
                F.substring(data, p["first"].cast("int") + 1, p["n"].cast("int") + length - 1).alias("data"),
            ),
        )

    cut = by_text.select(F.inline(let(F.col("text").cast("binary"), with_data)))
    return cut.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """The repeated strings of documents (key, text): key and spans, the positions that start one (first, last)."""
    pieces = find_pieces(docs, length)
    anchors = pieces.groupBy("anchor").agg(
        F.count("*").alias("count"), ((F.min("digest") < F.max("digest")) | F.bool_or("again")).alias("varied")
    )
    anchors = anchors.where("count > 1 or varied").drop("count")
    pieces = pieces.drop("again").join(anchors, "anchor").checkpoint()
    different = pieces.groupBy("anchor", "digest", "varied").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "first", "n")).alias("one")
    ).checkpoint()
    varied = different.where("varied").select("anchor", "digest", "one.*")
    found = search_shards(_shards(varied, docs, length), length).checkpoint()
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("one.n") - 1).alias("last")))
    runs = different.where("copies > 1").select("anchor", "digest", whole.alias("runs"))
    runs = runs.union(found.where(F.size("runs") > 0).select("anchor", "digest", "runs")).union(merge_shards(found))
    runs = runs.groupBy("anchor", "digest").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    placed = pieces.join(runs, ["anchor", "digest"]).select("key", "first", F.explode("runs").alias("run"))
    span = F.struct(*((F.col("first") + F.col(f"run.{edge}")).alias(edge) for edge in ("first", "last")))
    return placed.groupBy("key").agg(F.collect_set(span).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte of documents (doc_id, text) inside a string of `length` bytes that also starts elsewhere.

    Returns doc_id, n_bytes, removed (spans of bytes: start and end, merged and in order) and kept (the bytes that
    are left). Strings are judged on the whole input, overlapping ones included, and never reach across documents.
    A NULL text is empty. Each row is a document, so rows that repeat remove each other.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(docs, length).withColumnRenamed("key", "_key")
    joined = docs.join(spans, F.col("key") == F.col("_key"), "left").select("doc_id", "text", "spans")

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                data, merged = text.as_py().encode(), []
                for start, end in sorted((x["first"], x["last"] + length) for x in spans or ()):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], end)
                    else:
                        merged.append({"start": start, "end": end})
                edges = [0, *(x for span in merged for x in span.values()), len(data)]
                sizes.append(len(data))
                removed.append(merged)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            columns = [pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())]
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", "n_bytes", "removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )
