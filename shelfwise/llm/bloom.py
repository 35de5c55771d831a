"""Bloom filters over 64-bit hashes: filled by Spark, shared with its tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, log, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Bloom(NamedTuple):
    bits: np.ndarray  # bytes of 8 bits
    probes: int

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        places = positions(hashes, 8 * len(self.bits), self.probes)
        return (self.bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).all(axis=1)


def positions(hashes: np.ndarray, n_bits: int, probes: int) -> np.ndarray:
    """The bits of a filter that stand for 64-bit hashes, a row for each hash."""
    hashes = hashes.astype(np.int64).view(np.uint64)
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    found = (hashes & np.uint64(0xFFFFFFFF))[:, None] + step[:, None] * np.arange(probes, dtype=np.uint64)
    return (found % np.uint64(n_bits)).astype(np.int64)


def build_filter(hashes: DataFrame, n: int, miss: float, most_bytes: int | None = None) -> Bloom:
    """A filter over n hashes, the only column, that contains others by a chance of `miss`.

    Only the filter's bytes reach the driver. If `most_bytes` are too few for the chance, more others pass.
    """
    n_bytes = ceil(n * -log(miss) / log(2) ** 2 / 8) + 1
    n_bytes = min(n_bytes, most_bytes or n_bytes)
    probes = max(1, min(round(-log2(miss)), round(8 * n_bytes / max(1, n) * log(2))))

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.unique(positions(batch.column(0).to_numpy(), 8 * n_bytes, probes))
            yield pa.record_batch([found >> 3, 1 << (found & 7)], ["place", "bit"])

    filled = hashes.mapInArrow(places, "place long, bit long").groupBy("place").agg(F.bit_or("bit").alias("bits"))
    bits = np.zeros(n_bytes, dtype=np.uint8)
    for batch in filled.toArrow().to_batches():
        bits[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    return Bloom(bits, probes)


def passing(rows: DataFrame, hashed: Column, level: Bloom) -> DataFrame:
    """The rows whose hash the filter contains."""
    shared = rows.sparkSession.sparkContext.broadcast(level)

    @F.arrow_udf("boolean")
    def passes(hashes: pa.Array) -> pa.Array:
        return pa.array(shared.value.contains(hashes.to_numpy()))

    return rows.where(passes(hashed))
