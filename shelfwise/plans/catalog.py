"""Catalog, link and request-log jobs over a table folder.

All take ``(spark, tables_dir)`` and return what a job would report; ``plans/runs.py`` writes the changed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import commands, groups, imports, links, quality, replay, requests, status
from shelfwise.session import checkpoint_root
from shelfwise.sources.tables import Tables


def _cmds(t: Tables) -> DataFrame:
    return requests.parsed_requests(t.requests)


def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.parse_requests(Tables(spark, tables_dir).requests)


def create_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return commands.create_skus(_cmds(t), t.skus, t.links, t.listings).outcomes


def patch_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return commands.patch_skus(_cmds(t), t.skus).outcomes


def set_min_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return commands.set_min_stock(_cmds(t), t.skus).outcomes


def retire_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return commands.retire_skus(_cmds(t), t.skus, t.links).outcomes


def link_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return commands.link_items(_cmds(t), t.skus, t.links).outcomes


def unlink_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return commands.unlink_items(_cmds(t), t.links).outcomes


def set_warehouse_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return commands.set_warehouse_stock(_cmds(t), t.warehouse_stock, t.warehouses).outcomes


def auto_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return links.auto_link(t.skus, t.listings, t.links).summary


def sku_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return links.sku_links(t.skus, t.links)


def dangling_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return links.dangling_links(t.links, t.listings, t.skus)


def unlinked_listing_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return links.unlinked_listing_candidates(t.listings, t.links, t.skus)


def state_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.state_key_check(t.skus, t.links, t.listings, t.warehouses, t.warehouse_stock,
                                   t.fulfillment_stock, t.sales_ledger)


def spelling_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.spelling_conflicts(t.skus, t.listings, t.links, t.warehouse_stock, t.fulfillment_stock, t.sales_ledger)


def shared_product_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs that sell the same marketplace products under different codes."""
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    return groups.shared_product_groups(t.links, t.listings)


def plan_listing_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return status.plan_listing_status(_cmds(t), t.tenants, t.skus, t.links).plans


def status_sync_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status sync results with marketplace updates disabled: every planned item fails."""
    return status.status_sync_summary(plan_listing_status(spark, tables_dir))


def receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status sync results with marketplace updates enabled: what its answers say about each planned listing."""
    return status.settle_status_updates(plan_listing_status(spark, tables_dir), Tables(spark, tables_dir).marketplace_calls)


def replay_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every request when the log is applied in order, each kind seeing the others' changes."""
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    return replay.replay_requests(_cmds(t), t.skus, t.links, t.listings, t.warehouse_stock, t.warehouses).outcomes


def profile_sku_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return imports.profile_sku_files(_cmds(Tables(spark, tables_dir)))


def read_sku_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return imports.read_sku_rows(_cmds(Tables(spark, tables_dir))).drop("kind")


def preview_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return imports.preview_import(_cmds(t), t.skus)


def import_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    return imports.import_skus(_cmds(t), t.skus).applied


def import_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    return imports.import_skus(_cmds(t), t.skus).report
