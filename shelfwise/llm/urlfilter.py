"""Allow and block lists for URLs, held in cascades of Bloom filters.

A Bloom filter wrongly contains some keys. A cascade repairs that for all keys that can be asked for: the second
filter encodes the keys that the first wrongly contains, the third those of the list that the second wrongly
contains, and so on until no mistake is left. The cascade then knows for each of these keys whether it is listed.

The keys that can be asked for are the host endings and path beginnings of the corpus's own URLs. So judging URLs
takes no join, and a cascade takes a few bits for each listed key, however many URLs there are.
"""

from __future__ import annotations

from math import sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.bloom import Bloom, build_filter, passing

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

# Most filters of a cascade. From the second on, each halves the mistakes left, so no corpus comes near.
MAX_FILTERS = 64


class Cascade(NamedTuple):
    filters: list[Bloom]

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """For keys given by a row of hashes, one for each filter: whether the key is listed."""
        listed = np.zeros(len(hashes), dtype=bool)
        open_keys = np.arange(len(hashes))
        for k, level in enumerate(self.filters):
            open_keys = open_keys[level.contains(hashes[open_keys, k])]
            listed[open_keys] = k % 2 == 0
        return listed


def key_hash(key: Column, level: int) -> Column:
    """Each filter of a cascade has its own hash, so keys that collide in one differ in the next."""
    return F.xxhash64(F.lit(level), key)


def build_cascade(keys: DataFrame) -> Cascade:
    """The cascade for distinct keys (key, listed), exact for all of them.

    The first filter's errors are set so that about as many unlisted keys pass as there are listed ones, and each
    further filter lets half of what is left pass. That takes about log2(keys / listed keys) + 3 bits, times 1.5, for
    each listed key.
    """
    inside = keys.where("listed").select("key")
    outside = keys.where("not listed").select("key")
    n, others = inside.count(), outside.count()
    filters: list[Bloom] = []
    miss = min(0.5, n / max(1, others) / sqrt(2))
    while n:
        if len(filters) == MAX_FILTERS:
            raise ValueError("a key is both listed and not listed")
        hashed = key_hash(F.col("key"), len(filters))
        filters.append(build_filter(inside.select(hashed), n, miss))
        wrong = passing(outside, hashed, filters[-1]).checkpoint()
        inside, outside, n, miss = wrong, inside, wrong.count(), 0.5
    return Cascade(filters)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is NULL or has no `://`."""
    host = F.translate(F.regexp_extract(url, URL_PARTS, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def _keys(shapes: list[tuple[int, int]]) -> Column:
    """What rules of the given shapes (labels of the host, characters of the path) would have to be to fit, longest
    first; of equally long ones that with the longer host."""
    found = [
        F.struct(F.substring_index("host", ".", -labels).alias("host"), F.left("path", F.lit(length)).alias("path"))
        for labels, length in shapes
    ]
    named = F.transform(F.array_distinct(F.array(*found)), lambda x: F.struct(
        (-F.length(x["host"]) - F.length(x["path"])).alias("longest"), (-F.length(x["host"])).alias("deepest"),
        F.concat(x["host"], x["path"]).alias("key")))
    return F.transform(F.array_sort(named), lambda x: x["key"])


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge URLs by rules: adds host, path, rule and verdict.

    urls: rows with a column `url`; other columns stay, but for those four names. rules: rule (a host, then the
    beginning of a path, as in `example.org/en/`) and verdict, `allow` or `block`. A rule fits URLs of its host and of
    all hosts under it (hosts in lower case) whose path starts with the rule's. The longest fitting rule decides, without one `rule` is NULL
    and the verdict is `default`. NULL and malformed URLs have an empty host, which no rule fits. Repeated URLs are
    judged alike. If a rule is both allowed and blocked, it is blocked.
    """
    host, path = url_parts(F.col("url"))
    urls = urls.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    rules = rules.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict")).checkpoint()
    name = F.substring_index("rule", "/", 1)
    shape = F.struct(F.size(F.split(name, r"\.")).alias("labels"), (F.length("rule") - F.length(name)).alias("length"))
    shapes = [tuple(x[0]) for x in rules.select(shape).distinct().collect()]  # hosts' depths by paths' lengths
    if not shapes:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    asked = urls.where("host != ''").select(F.explode(_keys(shapes)).alias("key")).distinct()
    asked = asked.join(rules, F.col("key") == F.col("rule"), "left").select("key", "verdict").checkpoint()
    verdicts = ["allow", "block"]
    cascades = [build_cascade(asked.select("key", (F.coalesce("verdict", F.lit("")) == v).alias("listed")))
                for v in verdicts]
    depth = max(1, *(len(c.filters) for c in cascades))
    shared = urls.sparkSession.sparkContext.broadcast(cascades)

    @F.arrow_udf("int")
    def first_listed(hashes: pa.Array) -> pa.Array:
        """Twice the place of a URL's first listed key, and 1 more if that is blocked; NULL without one."""
        ends = hashes.offsets.to_numpy() // depth
        rows = hashes.values.to_numpy()[ends[0] * depth : ends[-1] * depth].reshape(-1, depth)
        listed = [c.contains(rows) for c in shared.value]
        hit = np.flatnonzero(listed[0] | listed[1])
        url = np.repeat(np.arange(len(hashes)), np.diff(ends))[hit]
        url, first = np.unique(url, return_index=True)
        found = np.full(len(hashes), -1)
        found[url] = 2 * (hit[first] - (ends[url] - ends[0])) + listed[1][hit[first]]
        return pa.array(found, pa.int32(), mask=found < 0)

    keys = F.when(F.col("host") != "", _keys(shapes)).otherwise(F.array().cast("array<string>"))
    hashes = F.flatten(F.transform("_keys", lambda key: F.array(*(key_hash(key, k) for k in range(depth)))))
    judged = urls.withColumn("_keys", keys).withColumn("_found", first_listed(hashes))
    verdict = F.when(F.col("_found").isNull(), default).when(F.col("_found") % 2 == 1, "block").otherwise("allow")
    rule = F.get("_keys", F.shiftright("_found", 1))
    return judged.withColumns({"rule": rule, "verdict": verdict}).drop("_keys", "_found")
