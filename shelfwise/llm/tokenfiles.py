"""Token ids as Arrow files of equal-length sequences, written and read back by Spark tasks.

Each part file is in Arrow's random-access file format. Its record batches hold two fixed-size lists a row: the
ids of a sequence and a mask that is 1 for ids and 0 for padding. A mapped file gives any sequence without a
copy. Documents follow each other across sequences; an index file beside each part says where each one starts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tokens import encoder

END_ID = 1

# Sequences in a record batch; each batch can be read on its own.
BATCH_ROWS = 64


def _schema(length: int, id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.uint8(), length))])


class SequenceWriter:
    """Writes a stream of ids as sequences of `length`, the last one padded with 0."""

    def __init__(self, sink: pa.NativeFile, length: int, id_type: pa.DataType):
        self.schema = _schema(length, id_type)
        self.dtype = id_type.to_pandas_dtype()
        self.length, self.waiting, self.size = length, [], 0
        self.file = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.dtype))
        self.size += len(ids)
        full = BATCH_ROWS * self.length
        if self.size >= full:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // full * full
            for start in range(0, whole, full):
                self._write(ids[start : start + full])
            self.waiting, self.size = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // self.length) * self.length, dtype=self.dtype)
        padded[: len(ids)] = ids
        mask = (np.arange(len(padded)) < len(ids)).astype(np.uint8)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, mask)]
        self.file.write_batch(pa.record_batch(lists, self.schema))

    def close(self) -> None:
        if self.size:
            self._write(np.concatenate(self.waiting))
        self.file.close()


class SequenceFile:
    """Random access to the sequences of a part file; arrays are views of the file where it can be mapped."""

    def __init__(self, files: fs.FileSystem, path: str):
        local = isinstance(files, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(path) if local else files.open_input_file(path))
        self.length = self.reader.schema.field("ids").type.list_size

    def sequence(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of the k-th sequence."""
        batch = self.reader.get_batch(k // BATCH_ROWS)
        start = k % BATCH_ROWS * self.length
        return tuple(c.flatten().to_numpy()[start : start + self.length] for c in batch.columns)

    def documents(self, starts: Iterable[int], sizes: Iterable[int]) -> Iterator[np.ndarray]:
        """The ids of documents, given in the order of the file by first id and number of ids."""
        full, at, ids = BATCH_ROWS * self.length, -1, None
        for start, size in zip(starts, sizes, strict=True):
            parts = []
            while size:
                if start // full != at:
                    at = start // full
                    ids = self.reader.get_batch(at).column(0).flatten().to_numpy()
                parts.append(ids[start % full : start % full + size])
                start, size = start + len(parts[-1]), size - len(parts[-1])
            yield parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, length: int = 2048
) -> list[tuple[str, int]]:
    """Encode documents (doc_id, text) into part files under `folder`, in ascending doc_id order.

    `folder` is shared by driver and executors. Returns each part's path and number of ids, in order; this is
    all that reaches the driver. A task that runs again replaces its own part. A NULL or empty text is the end
    id alone, NULL ids come first, and rows that repeat are written as often as they occur.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        task = TaskContext.get()
        path = f"{root}/part-{task.partitionId():06d}"
        draft = f"{path}-{task.taskAttemptId()}"
        encode = encoder(tokenizer_path)
        small = encode.tokenizer.get_vocab_size() <= 1 << 16
        doc_ids, sizes = [], []
        with files.open_output_stream(draft) as sink:
            writer = SequenceWriter(sink, length, pa.uint16() if small else pa.uint32())
            for batch in batches:
                doc_ids.append(batch.column(0))
                for text in batch.column(1):
                    ids = np.append(np.frombuffer(encode.encode(text.as_py()), dtype="<u4"), np.uint32(END_ID))
                    writer.add(ids)
                    sizes.append(len(ids))
            writer.close()
        index = pa.table({"doc_id": pa.chunked_array(doc_ids, pa.int64()), "n_tokens": pa.array(sizes, pa.int64())})
        with files.open_output_stream(f"{draft}-index") as sink, pa.ipc.new_file(sink, index.schema) as out:
            out.write_table(index)
        files.move(f"{draft}-index", f"{path}.index.arrow")
        files.move(draft, f"{path}.arrow")
        yield pa.record_batch({"path": [path], "part": [task.partitionId()], "n": [sum(sizes)]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    written = ordered.sortWithinPartitions("doc_id").mapInArrow(write, "path string, part long, n long")
    return [(r["path"], r["n"]) for r in sorted(written.collect(), key=lambda r: r["part"])]


def read_token_files(spark: SparkSession, folder: str, parts: list[tuple[str, int]]) -> DataFrame:
    """A row for each document of the part files: doc_id, start (ids before it in all parts), n_tokens, ids."""
    before = [0, *accumulate(n for _, n in parts)]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(folder)
        for k in (k for batch in batches for k in batch.column(0).to_pylist()):
            path = parts[k][0]
            with files.open_input_file(f"{path}.index.arrow") as source:
                index = pa.ipc.open_file(source).read_all()
            sizes = index["n_tokens"].to_numpy()
            starts = np.cumsum(sizes) - sizes
            found = SequenceFile(files, f"{path}.arrow").documents(starts.tolist(), sizes.tolist())
            for at in range(0, len(sizes), 256):
                own = slice(at, at + 256)
                ids = [next(found).astype("<u4").tobytes() for _ in sizes[own]]
                columns = [index["doc_id"][own].combine_chunks(), pa.array(starts[own] + before[k])]
                columns += [pa.array(sizes[own]), pa.array(ids, pa.binary())]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    parts_table = spark.range(0, len(parts), 1, max(1, len(parts)))
    return parts_table.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_files(docs: DataFrame, tokenizer_path: str, shared: str, length: int = 2048) -> DataFrame:
    """Write documents as token files in a new folder under `shared` and read them back."""
    folder = f"{shared}/tokens-{uuid.uuid4().hex}"
    parts = write_token_files(docs, tokenizer_path, folder, length)
    return read_token_files(docs.sparkSession, folder, parts)


def with_checksum(read: DataFrame) -> DataFrame:
    """Replace the ids by their unsigned CRC-32."""
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
