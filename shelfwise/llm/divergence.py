"""How the sources of a language differ in their words.

The words to compare are those that enough documents hold. They are found without gathering all words: a beginning of
a few bytes is held by at least as many documents as each word that starts with it, so rare beginnings and all their
words are dropped first. The beginnings that are left grow, level by level, until they are whole words.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root

# Bytes of UTF-8 text: A-Z become a-z, other ASCII characters but a-z separate words, all else belongs to words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))

# Bytes of text that are counted at a time.
PART = 1 << 24

# Bytes of the beginnings that are looked at before whole words.
WIDTHS = (8, 16)

# Shares are whole numbers of this part.
SCALE = 1000**3

# Sources that a task compares with all others at a time.
SOURCES = 1024


def _stored(df: DataFrame) -> DataFrame:
    """The table, written to the checkpoint folder and read back."""
    path = f"{checkpoint_root(df.sparkSession)}/divergence-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _part_counts(texts: list[bytes]) -> tuple[pa.Array, list[np.ndarray]]:
    """The distinct terms of texts; for each its occurrences, documents, and the documents it stands for by width."""
    letters = np.frombuffer(b" ".join(texts).translate(LETTERS) + b" ", dtype=np.uint8)
    inside = letters != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters[inside])]
    found = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
    terms, term = found.dictionary, found.indices.to_numpy().astype(np.int64)
    size = max(1, len(terms))
    text = np.searchsorted(np.cumsum([len(x) + 1 for x in texts]), starts, side="right")
    held = np.sort(text * size + term)
    held = held[np.diff(held, prepend=-1) > 0]
    counts = [np.bincount(x, minlength=len(terms)) for x in (term, held % size)]
    lengths = pc.binary_length(terms).to_numpy()
    for width in WIDTHS:
        held = held[lengths[held % size] >= width]
        beginning = pc.binary_slice(terms, 0, width).dictionary_encode().indices.to_numpy()
        _, first = np.unique(held // size * size + beginning[held % size], return_index=True)
        counts.append(np.bincount(held[first] % size, minlength=len(terms)))
    return terms, counts


def count_terms(docs: DataFrame) -> DataFrame:
    """Words of documents (lang, source, text), counted for as many documents of a group as a task meets in a row.

    Returns lang, source, term, n (occurrences), docs (documents that hold it) and for each width docs_<width>: the
    documents in which the term stands for all that begin like it, as each document names one term for a beginning.
    So their sum over these terms is the number of documents that hold the beginning. Each group also has a row with an
    empty term, so that groups without words are not lost.
    """

    def rows(group: tuple, texts: list[bytes]) -> pa.RecordBatch:
        terms, counts = _part_counts(texts)
        terms = pa.concat_arrays([pa.array([b""]), terms]).cast(pa.string())
        columns = [pa.repeat(x, len(terms)) for x in group]
        return pa.record_batch([*columns, terms, *(np.append(0, x) for x in counts)], names)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, texts = None, 0, []
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in range(3)), strict=True):
                if held > PART or group != (lang, source):
                    if texts:
                        yield rows(group, texts)
                    group, held, texts = (lang, source), 0, []
                texts.append(text.as_py().encode())
                held += len(texts[-1])
        if texts:
            yield rows(group, texts)

    names = ["lang", "source", "term", "n", "docs", *(f"docs_{width}" for width in WIDTHS)]
    schema = ", ".join(f"{name} {'long' if k > 2 else 'string'}" for k, name in enumerate(names))
    # Documents of a group lie together, and a large group is dealt to many tasks.
    keys = ["lang", "source", F.monotonically_increasing_id()]
    dealt = docs.select("lang", "source", "text").repartitionByRange(*keys).sortWithinPartitions("lang", "source")
    return dealt.mapInArrow(count, schema)


def frequent_terms(counted: DataFrame, least: int) -> DataFrame:
    """The terms that at least `least` documents of their language hold: lang, source, term, n, n_lang."""
    growing, whole = counted.where("term != ''"), []
    for width in WIDTHS:
        whole.append(growing.where(F.octet_length("term") < width))
        beginning = F.substring(F.col("term").cast("binary"), 1, width)
        growing = growing.where(F.octet_length("term") >= width).withColumn("beginning", beginning)
        frequent = growing.groupBy("lang", "beginning").agg(F.sum(f"docs_{width}").alias("held"))
        growing = growing.join(frequent.where(F.col("held") >= least), ["lang", "beginning"], "left_semi").drop("beginning")
    terms = reduce(DataFrame.union, whole, growing).select("lang", "source", "term", "n", "docs")
    terms = terms.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    terms = terms.withColumns({"n_lang": F.sum("n").over(term), "held": F.sum("docs").over(term)})
    return terms.where(F.col("held") >= least).drop("docs", "held")


def _share(count: Column | str, total: str, terms: str) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + terms)), by long division in steps of 1000.

    It is exact for totals up to 9 * 10**15, beyond which Spark reports an overflow.
    """
    below = F.col(total) + F.col(terms)
    rest = F.coalesce(count, F.lit(0)).cast("long") + 1
    share, rest = F.call_function("div", rest, below), rest % below
    for _ in range(3):
        share, rest = share * 1000 + F.call_function("div", rest * 1000, below), rest * 1000 % below
    return share + 1


def _excess(p: str, q: str) -> Column:
    """floor((p - q)^2 / q) of two shares; its numbers stay below 2^63."""
    gap = F.col(p) - F.col(q)
    return F.call_function("div", gap * gap, F.col(q))


def _add_up(terms: DataFrame) -> DataFrame:
    """Sums of excess over terms (lang, part, absent, present), sorted by lang and part: lang, a, b, value.

    absent: the share that each source of the language has of a term it lacks. present: place and share of each
    source that has the term. part: which SOURCES sources are compared with all.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sums = None, np.zeros((0, 0), dtype=np.int64)

        def found() -> pa.RecordBatch:
            a, b = np.indices(sums.shape).reshape(2, -1)
            own = a + key[1] * SOURCES != b
            lang = pa.array([key[0]] * int(own.sum()), pa.string())
            columns = [lang, (a + key[1] * SOURCES)[own], b[own], sums.ravel()[own]]
            return pa.record_batch(columns, ["lang", "a", "b", "value"])

        for batch in batches:
            keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            cuts = [0, *(k for k in range(1, len(keys)) if keys[k] != keys[k - 1]), len(keys)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if start == end:
                    continue
                rows = batch.slice(start, end - start)
                shares = rows.column(2).flatten().to_numpy().reshape(end - start, -1).copy()
                if keys[start] != key:
                    if key:
                        yield found()
                    key = keys[start]
                    sums = np.zeros((min(SOURCES, shares.shape[1] - key[1] * SOURCES), shares.shape[1]), dtype=np.int64)
                present = rows.column(3)
                term = np.repeat(np.arange(end - start), np.diff(present.offsets.to_numpy()))
                place, share = (x.to_numpy() for x in present.flatten().flatten())
                shares[term, place] = share
                step = max(1, (1 << 20) // shares.shape[1])
                for some in (shares[k : k + step] for k in range(0, len(shares), step)):
                    for a in range(len(sums)):
                        gap = some[:, a + key[1] * SOURCES, None] - some
                        sums[a] += (gap * gap // some).sum(axis=0)
        if key:
            yield found()

    return terms.mapInArrow(add, "lang string, a long, b long, value long")


def compare_sources(docs: DataFrame, least: int = 3, top: int = 200) -> DataFrame:
    """Compare the sources of each language by their words: lang, source, part, item, value, rank.

    docs: text, lang and source; NULL counts as an empty text or name, other columns don't matter. A word is a run of
    letters A-Z, read in lower case, and non-ASCII characters. The words that `least` documents of the language hold
    count, each row being a document. A source's share of a word is its occurrences plus one, in parts of SCALE of all
    of them. The excess of share p over q is floor((p - q)^2 / q).

    Part `pair` has for each source all others as items, by the sum of its excess over theirs; 0 if the language has no
    frequent words. Part `term` has the `top` words in which the source exceeds the whole language most. rank counts
    from 1 for each source and part, equal values by item.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = _stored(count_terms(texts))
    counts = _stored(frequent_terms(counted, least))

    langs = counts.groupBy("lang", "term").agg(F.first("n_lang").alias("n"))
    langs = langs.groupBy("lang").agg(F.sum("n").alias("total_lang"), F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    place = (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place")
    groups = counted.where("term = ''").select("lang", "source").distinct().select("lang", "source", place)
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    groups = _stored(groups)

    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share("n", "total", "terms"))
    above = shares.withColumn("q", _share("n_lang", "total_lang", "terms"))
    above = above.where("p > q").select("lang", "source", F.col("term").alias("item"), _excess("p", "q").alias("value"))

    absent = F.array_sort(F.collect_list(F.struct("place", _share(F.lit(0), "total", "terms").alias("p"))))
    absent = groups.where("terms > 0").groupBy("lang").agg(F.transform(absent, lambda x: x["p"]).alias("absent"))
    terms = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "p")).alias("present"))
    part = F.explode(F.sequence(F.lit(0), F.floor((F.size("absent") - 1) / SOURCES)))
    terms = terms.join(absent, "lang").select("lang", part.alias("part"), "absent", "present")
    sums = _add_up(terms.repartition("lang", "part", F.xxhash64("present") % 64).sortWithinPartitions("lang", "part"))
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    without = groups.where("terms = 0").select("lang", F.col("place").alias("a"))
    others = without.groupBy("lang").agg(F.collect_list("a").alias("b"))
    without = without.join(others, "lang").select("lang", "a", F.explode("b").alias("b"), F.lit(0).cast("long").alias("value"))
    pairs = sums.unionByName(without.where("a != b"))
    pairs = pairs.join(groups.select("lang", F.col("place").alias("a"), "source"), ["lang", "a"])
    pairs = pairs.join(groups.select("lang", F.col("place").alias("b"), F.col("source").alias("item")), ["lang", "b"])

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.select("*", rank, F.lit("pair").alias("part")).select(columns)
    return pairs.unionByName(above.select("*", rank, F.lit("term").alias("part")).where(F.col("rank") <= top).select(columns))
