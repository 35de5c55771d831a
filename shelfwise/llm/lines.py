"""Removal of line runs that an earlier document, or an earlier place in the same one, already holds.

Every line starts one window and ends another. Windows join on their smallest line hash and a hash of all their lines,
so any two copies of a run share all windows inside it. Together these cover the run from the first to the last line
that agrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import SPACE_RUN, WORD, let

# A run counts from so many words, or from so many lines if they are short.
MIN_WORDS = 20
MIN_LINES = 3


def line_windows(text: Column) -> Column:
    """The windows of a text: arrays of (fingerprint, content, first, last), lines counted from 0.

    From each line a window reaches forward, and another back, until it has MIN_WORDS words or MIN_LINES lines.
    Lines without a word are no part of a run.
    """
    numbered = F.transform(
        F.split(text, "\n"),
        lambda x, i: F.struct(
            F.xxhash64(F.trim(x)).alias("hash"), F.size(F.split(F.trim(x), SPACE_RUN)).alias("n"), i.alias("at"),
            x.rlike(WORD).alias("filled"),
        ),
    )

    def around(lines: Column) -> Column:
        def reach(i: Column, way: int) -> Column:
            near = [F.get(lines, i + way * k) for k in range(MIN_LINES)]
            found = F.lit(None)
            for size in range(MIN_LINES, 0, -1):
                own = near[:size][::way]
                hashes = [x["hash"] for x in own]
                window = F.struct(
                    (F.least(*hashes) if size > 1 else hashes[0]).alias("fingerprint"),
                    F.xxhash64(F.lit(size), *hashes).alias("content"),
                    own[0]["at"].alias("first"),
                    own[-1]["at"].alias("last"),
                )
                enough = near[size - 1].isNotNull()
                if size < MIN_LINES:
                    enough &= sum((x["n"] for x in own[1:]), own[0]["n"]) >= MIN_WORDS
                found = F.when(enough, window).otherwise(found)
            return found

        both = F.transform(lines, lambda _, i: F.array(reach(i, 1), reach(i, -1)))
        return F.array_distinct(F.filter(F.flatten(both), lambda x: x.isNotNull()))

    return let(F.filter(numbered, lambda x: x["filled"]), around)


def without_lines(text: Column, runs: Column) -> Column:
    """The text without the lines inside any of the runs (first, last)."""
    kept = F.filter(
        F.split(text, "\n"), lambda _, i: ~F.exists(runs, lambda r: (r["first"] <= i) & (i <= r["last"]))
    )
    return F.array_join(kept, "\n")


def merged(runs: Column) -> Column:
    """Sorted runs without overlap."""
    start = F.array().cast("array<struct<first:int,last:int>>")

    def add(done: Column, run: Column) -> Column:
        before = F.get(done, F.size(done) - 1)
        joined = F.struct(before["first"].alias("first"), F.greatest(before["last"], run["last"]).alias("last"))
        touches = (F.size(done) > 0) & (run["first"] <= before["last"] + 1)
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(
            F.concat(done, F.array(run))
        )

    return F.aggregate(F.sort_array(runs), start, add)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """The line runs to remove: doc_id, version (hash of the text) and runs, merged and in order.

    Documents count in doc_id order, NULL first. The first copy of a run stays, also where copies overlap.
    """
    version = F.xxhash64("text").alias("version")
    windows = docs.select("doc_id", version, F.explode(line_windows(F.col("text"))).alias("w")).select(
        "doc_id", "version", "w.*"
    )
    place = F.struct("doc_id", "version", "first", "last")
    origins = windows.groupBy("fingerprint", "content").agg(F.min(place).alias("origin"), F.count("*").alias("n"))
    later = windows.join(origins.where("n > 1").drop("n"), ["fingerprint", "content"])
    same = F.col("doc_id").eqNullSafe(F.col("origin.doc_id")) & (F.col("version") == F.col("origin.version"))
    first = F.when(same, F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first"))
    later = later.where(~same | (F.col("first") != F.col("origin.first")))
    runs = later.select("doc_id", "version", first.alias("first"), "last").where("first <= last")
    return runs.groupBy("doc_id", "version").agg(merged(F.collect_set(F.struct("first", "last"))).alias("runs"))


def drop_repeated_runs(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) without the line runs that came earlier, and the removed lines' number.

    Adds n_removed_lines. Documents that lose all their lines have an empty text; other texts keep their
    remaining lines as they are. NULL texts stay NULL. Repeated rows are one document, so they do not remove
    each other's lines.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("own_version"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("own_version") == F.col("version"))
    joined = rows.join(repeated_runs(docs), same, "left")
    text, runs = F.col("row.text"), F.col("runs")
    columns = [
        F.when(runs.isNull(), text).otherwise(without_lines(text, runs)).alias(c)
        if c == "text"
        else F.col(f"row.`{c}`")
        for c in docs.drop("n_removed_lines").columns
    ]
    removed = F.aggregate(F.coalesce(runs, F.array()), F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return joined.select(*columns, removed.cast("long").alias("n_removed_lines"))
