"""Packing of tokenized documents into sequences of fixed length with little padding.

A document longer than a sequence fills whole sequences first. The remainders are packed by cutting-stock
patterns over their length histogram, and ranked documents take the places that the patterns offer.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.cutting import plan_patterns
from shelfwise.llm.tokens import encoder

END_ID = 1

# Lengths are rounded up to a multiple of capacity / STEPS for the patterns.
STEPS = 256

# Ranks within a length are counted in so many parts, so that a frequent length is no single task.
RANK_PARTS = 1024


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Cut each document's ids, end id included, into pieces of at most `capacity` ids.

    Returns doc_id, start, length, ids_crc32 and doc_tokens, and with `keep_ids` the ids as little-endian
    unsigned 32-bit integers. A NULL or empty text is the end id alone. Each row is a document of its own.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path).encode
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py()) + end
                n = len(ids) // 4
                for start in range(0, n, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), n, piece if keep_ids else None))
            columns = list(zip(*rows, strict=True))[: len(fields)]
            arrays = [pa.array(c, kind) for c, (_, kind) in zip(columns, fields, strict=True)]
            yield pa.record_batch(arrays, pa.schema(fields))

    long = pa.int64()
    fields = [("doc_id", long), ("start", long), ("length", long), ("ids_crc32", long), ("doc_tokens", long)]
    fields += [("ids", pa.binary())] * keep_ids
    kinds = ", ".join(f"{name} {'binary' if kind == pa.binary() else 'long'}" for name, kind in fields)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, kinds)


def _places(patterns: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """For each size, a row for each pattern that holds it: first rank, items a sequence, first sequence."""
    places: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for pattern, times in patterns:
        for size, items in pattern.items():
            places.setdefault(size, []).append((taken.get(size, 0), items, sequence))
            taken[size] = taken.get(size, 0) + items * times
        sequence += times
    return {size: np.array(rows).T for size, rows in places.items()}


def assign_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to pieces with a `length` of 1 to `capacity`.

    The pieces must be a stored table or a checkpoint, as they are read more than once. Sequence ids count
    from 0, and the pieces of a sequence follow each other without a gap.
    """
    grain = -(-capacity // STEPS)
    pieces = pieces.withColumn("_row", F.monotonically_increasing_id()).withColumn(
        "_size", F.ceil(F.col("length") / grain).cast("int")
    )
    histogram = {r["_size"]: r["count"] for r in pieces.groupBy("_size").count().collect()}
    places = _places(plan_patterns(histogram, capacity // grain))

    pieces = pieces.withColumn("_part", F.pmod(F.xxhash64("_row"), F.lit(RANK_PARTS)).cast("int"))
    parts = pieces.groupBy("_size", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_size", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_size", "_part").orderBy("_row")
    ranked = pieces.withColumn("_rank", F.row_number().over(within) - 1).join(parts, ["_size", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ranks = (np.asarray(batch.column(c)) for c in ("_size", "_rank"))
            sequences = np.zeros(len(sizes), dtype=np.int64)
            for size in np.unique(sizes):
                first, items, sequence = places[int(size)]
                own = sizes == size
                k = np.searchsorted(first, ranks[own], side="right") - 1
                sequences[own] = sequence[k] + (ranks[own] - first[k]) // items[k]
            own_columns = batch.select([c for c in batch.schema.names if c not in ("_size", "_rank")])
            yield own_columns.append_column("sequence_id", pa.array(sequences))

    kept = ranked.drop("_part", "_before")
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name not in ("_size", "_rank")]
    placed = kept.mapInArrow(place, ", ".join([*kinds, "sequence_id long"]))
    earlier = Window.partitionBy("sequence_id").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))).drop("_row")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Tokenize documents (doc_id, text) and pack them; a row for each piece, with its sequence and place there.

    No documents give no pieces. Rows that repeat are packed as often as they occur.
    """
    return assign_sequences(token_pieces(docs, tokenizer_path, capacity, keep_ids).checkpoint(), capacity)
