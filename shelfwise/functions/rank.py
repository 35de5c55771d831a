"""First-wins and last-wins selection, and keyed upserts.

Loops that "see their own writes" become an explicit order plus a winner per
key. These helpers keep that choice deterministic: ties are broken by the
listed order columns, never by arrival in a partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[str | Column], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out.append(c.desc_nulls_last() if descending else c.asc_nulls_last())
    return out


def first_per(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep, per key, the row that comes first in ``order`` (ascending)."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, False))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def last_per(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep, per key, the row that comes last in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_order(order, True))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


TENANT_PARTS = 64


def of_tenants(rows: DataFrame, others: DataFrame, spread_by: str, how: str) -> DataFrame:
    """Rows whose tenant has a row in `others` (left_semi) or has none (left_anti).

    The distinct tenants are few and repeated for each part, so that a large tenant's rows, dealt to the parts by
    `spread_by`, do not meet in one task.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(TENANT_PARTS - 1)))
    tenants = others.select("tenant_id").distinct().withColumn("_part", parts)
    own = F.pmod(F.xxhash64(spread_by), F.lit(TENANT_PARTS)).cast("int")
    return rows.withColumn("_part", own).join(tenants, ["tenant_id", "_part"], how).drop("_part")
