"""URL filter, source comparison and manifest against brute-force versions, on small rows that include odd ones."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import divergence, manifest, queries, urlfilter

LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})


def made_up_urls():
    rng = random.Random(3)
    hosts = ["a.org", "Blog.A.org", "x.example.org", "example.org", "b.com", "com", "norg", "k.b.com.", ""]
    paths = ["", "/", "/fr/1", "/de/", "/en/12", "/en/2", "/es/x?org/", "?q=://x.org/", "#f", "//", "/é\n/"]
    urls = [f"{rng.choice(['http', 'x'])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(150)]
    return [*urls, None, "", "no scheme", "://", "a://b://c.com/fr/", "http://a.org/" + "y" * 50000]


def judged(url, rules, default):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
        host = host.translate(LOWER)
    fits = []
    for rule, verdict in rules:
        name, _, rest = rule.partition("/")
        if f".{host}".endswith(f".{name}") and path.startswith(f"/{rest}") and host:
            fits.append((len(rule), len(name), rule, verdict))
    return (host, path, *(max(fits)[2:] if fits else (None, default)))


def test_urls_are_judged_by_the_longest_rule(spark):
    rules = [*queries.URL_RULES, ("a.org/fr/", "block"), ("org/fr/1", "allow"), ("blog.a.org/", "block")]
    urls = made_up_urls()
    df = spark.createDataFrame([(k, u, "own") for k, u in enumerate(urls)], "page_id long, url string, verdict string")
    given = spark.createDataFrame([*rules, (None, "block")], "rule string, verdict string")
    got = urlfilter.judge_urls(df.union(df.limit(3)), given, "block").collect()
    assert len(got) == len(urls) + 3
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == judged(r.url, rules, "block"), r.url
    assert urlfilter.judge_urls(df.limit(0), given).isEmpty()
    assert {r.verdict for r in urlfilter.judge_urls(df, given.limit(0)).collect()} == {"allow"}


def test_cascade_is_exact_for_all_its_keys(spark):
    keys = spark.range(20000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 40 == 0).alias("listed"))
    cascade = urlfilter.build_cascade(keys)
    depth = len(cascade.filters)
    hashes = keys.select("listed", *(urlfilter.key_hash(F.col("key"), k) for k in range(depth))).toPandas().to_numpy()
    assert (cascade.contains(hashes[:, 1:].astype(np.int64)) == hashes[:, 0].astype(bool)).all()
    assert depth > 2 and sum(len(f.bits) for f in cascade.filters) < 1000
    both = keys.where("key = '1'").withColumn("listed", F.explode(F.array(F.lit(True), F.lit(False))))
    with pytest.raises(ValueError):
        urlfilter.build_cascade(both)


def made_up_documents():
    rng = random.Random(8)
    stems = ["stone", "Über", "internationalization", "internationalizations", "x", "ÉTÉ", "İ", "naïve", "K"]
    words = [w + rng.choice(["", "s", "ly", "Age"]) for w in stems for _ in range(4)] + ["q" * 30000 + "é", "q" * 30000]
    rows = []
    for _ in range(90):
        text = "".join(rng.choice(words) + rng.choice([" ", "1", "\n", ", ", "-", "\x7f"]) for _ in range(rng.randint(0, 40)))
        rows.append((text, rng.choice(["en", "de", None]), rng.choice(["a", "b", "ü", None, ""])))
    return [*rows, rows[0], rows[0], (None, "en", "c"), ("", "xx", "a"), ("one two", "xx", "b"), ("lone", "yy", "a")]


def compared(rows, least, top):
    texts, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        texts[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    found = []
    for lang, held in texts.items():
        kept = [w for w, n in held.items() if n >= least]

        def shares(n):
            total = sum(n[w] for w in kept)
            return {w: 1 + 10**9 * (n[w] + 1) // (total + len(kept)) for w in kept}

        own = {s: shares(n) for (x, s), n in counts.items() if x == lang}
        whole = shares(sum((n for (x, _), n in counts.items() if x == lang), Counter()))
        for a, p in own.items():
            pairs = [(-sum((p[w] - q[w]) ** 2 // q[w] for w in kept), b.encode()) for b, q in own.items() if a != b]
            terms = [(-((p[w] - whole[w]) ** 2 // whole[w]), w.encode()) for w in kept
                     if counts[lang, a][w] and p[w] > whole[w]]
            for part, items in ("pair", sorted(pairs)), ("term", sorted(terms)[:top]):
                found += [(lang, a, part, b.decode(), -v, k) for k, (v, b) in enumerate(items, 1)]
    return sorted(found)


@pytest.mark.parametrize("part,sources", [(1 << 24, 1024), (200, 2)])
def test_sources_compared_by_their_words(spark, monkeypatch, part, sources):
    monkeypatch.setattr(divergence, "PART", part)
    monkeypatch.setattr(divergence, "SOURCES", sources)
    rows = made_up_documents()
    df = spark.createDataFrame([(*r, 7) for r in rows], "text string, lang string, source string, term long").repartition(3)
    got = divergence.compare_sources(df, 3, 5).collect()
    assert sorted(map(tuple, got)) == compared(rows, 3, 5)
    assert divergence.compare_sources(df.limit(0)).isEmpty()


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][k : k + 8])) for k in range(0, len(found[-1]), 8)])
    return found


def siblings(tree, k):
    found = []
    for level in tree[:-1]:
        start = k // 8 * 8
        found.append(("".join(level[start:k]), "".join(level[k + 1 : start + 8])))
        k //= 8
    return found


FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DDL = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("depth", [1, 3])
def test_manifest_equals_a_tree_made_by_hand(spark, monkeypatch, depth):
    monkeypatch.setattr(manifest, "LEVELS", depth)
    monkeypatch.setattr(manifest, "BLOCK", 8**depth)
    rng = random.Random(2)
    rows = [(k, "s", rng.choice(["en", "en", "en", "ü"]), None, rng.choice(["é b", "", None, "A" * 9])) for k in range(150)]
    rows += [rows[5], (5, "t", rows[5][2], 1, "x"), (None, None, None, None, None), (900, "s", "zz", 3, "A" * 70000)]
    rows += [(1000 + k, "s", f"l{k:02}", 1, "few") for k in range(9)]
    df = spark.createDataFrame(rows, DDL).repartition(3)
    now = df.where("doc_id is null or doc_id != 7").withColumn("text", F.when(F.col("doc_id") == 9, "new").otherwise(F.col("text")))
    found = manifest.audit(now.withColumn("root", F.lit(1)), manifest.build(df)).collect()

    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([leaf(r) for r in sorted(groups[g], key=lambda r: (r[0] or -1, leaf(r)))]) for g in names}
    trunk = levels([trees[g][-1][0] for g in names])
    expected = []
    for j, g in enumerate(names):
        for k, row in enumerate(sorted(groups[g], key=lambda r: (r[0] or -1, leaf(r)))):
            path = siblings(trees[g], k) + siblings(trunk, j)
            folded = None if row[0] == 7 else leaf((*row[:4], "new") if row[0] == 9 else row)
            for left, right in path if folded else []:
                folded = digest(left + folded + right)
            proof = digest("".join(a + b for a, b in path))
            expected.append((row[0], leaf(row), trees[g][-1][0], trunk[-1][0], proof, folded, folded == trunk[-1][0]))
    assert Counter(map(tuple, found)) == Counter(expected)
    assert sum(not r.verified for r in found) == 2


def test_manifest_of_no_documents(spark):
    empty = spark.createDataFrame([], DDL)
    assert manifest.audit(empty, manifest.build(empty)).isEmpty()
