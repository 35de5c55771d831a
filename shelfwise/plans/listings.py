"""Listing jobs over a table folder: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import listings as ops
from shelfwise.plans.clock import run_time
from shelfwise.sources.tables import Tables


def unwrap_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.unwrap_items(Tables(spark, tables_dir).listing_envelopes)


def extract_listing_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.extract_listing_skus(Tables(spark, tables_dir).listing_envelopes)


def classify_logistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.classify_logistics(Tables(spark, tables_dir).listing_envelopes)


def normalize_listings(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    return ops.normalize_listings(Tables(spark, tables_dir).listing_envelopes, run_time(now))


def sync_listings(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The whole new listing cache after refreshing every fetched tenant."""
    t = Tables(spark, tables_dir)
    return ops.sync_listings(t.listings, t.listing_envelopes, run_time(now)).listings


def listing_cache_diff(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.listing_cache_diff(t.listings, t.listing_envelopes, run_time(now))


def sync_fulfillment_stock(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.sync_fulfillment_stock(t.fulfillment_stock, t.listings, t.listing_envelopes,
                                      run_time(now)).fulfillment_stock


def discover_item_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.discover_item_ids(Tables(spark, tables_dir).marketplace_calls)


def listing_fetch_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.listing_fetch_gaps(t.marketplace_calls, t.listing_envelopes, t.listings, t.links).missing
