"""Corpus jobs over a table folder: each applies one operator to the whole `documents` (or `embeddings`) table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    divergence, lines, mixing, neardup, packing, quality, repeats, secrets, surrogates, tokenfiles, topk, urlfilter,
)
from shelfwise.session import checkpoint_root


# Which pages may enter a corpus, by host and beginning of the path.
URL_RULES = [
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def read(spark: SparkSession, tables_dir: str, table: str = "documents") -> DataFrame:
    """A table of the folder, in a session that has a checkpoint folder."""
    checkpoint_root(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of each document and whether it is good enough to keep."""
    rated = quality.rate_documents(read(spark, tables_dir).select("doc_id", "text"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return rated.select(*first, *(c for c in rated.columns if c not in {*first, "text"}))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without the line runs that came earlier, and how many lines each lost."""
    return lines.drop_repeated_runs(read(spark, tables_dir).select("doc_id", "text"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in strings of 200 bytes that occur elsewhere, and a digest of the rest."""
    left = repeats.remove_repeats(read(spark, tables_dir))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return left.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of each document, by pairs of words."""
    return neardup.near_duplicates(read(spark, tables_dir), size=2)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 2048 ids."""
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return packing.pack_documents(read(spark, tables_dir), tokenizer)


def written_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The documents as token files, read back: place, number and checksum of each document's ids."""
    tokenizer = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    found = tokenfiles.token_files(read(spark, tables_dir), tokenizer, checkpoint_root(spark))
    return tokenfiles.with_checksum(found)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document, with its source's size and target."""
    mixed = mixing.mix_sources(read(spark, tables_dir).select("doc_id", "text", "source"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 vectors of greatest inner product to every hundredth vector."""
    return topk.top_products(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where secrets stand in each document, encoded ones included."""
    return secrets.summarize(secrets.find_secrets(read(spark, tables_dir)))


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with surrogates for personal data.

    The key comes from the session setting spark.shelfwise.surrogateKey. Without one each run draws its own, and
    surrogates then agree within the run only.
    """
    key = spark.conf.get("spark.shelfwise.surrogateKey", None) or os.urandom(32).hex()
    return surrogates.replace_personal_data(read(spark, tables_dir), key.encode())


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the URL rules allow."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    judged = urlfilter.judge_urls(read(spark, tables_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each language's sources differ in their words, and by which words."""
    return divergence.compare_sources(read(spark, tables_dir).select("text", "lang", "source"))
