"""Tenant administration reports: sign-in eligibility, directory, connections, run history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.rank import last_per
from shelfwise.functions.sqltext import ts_sql
from shelfwise.functions.text import strip
from shelfwise.plans.clock import DEFAULT_RUN_TIME

# Keys of each run type's result JSON, as typed columns of run_results.
RUN_RESULT_SCHEMA = (
    "total BIGINT, sincronizado_em STRING, produtos_processados BIGINT, registros_inseridos BIGINT, "
    "registros_ignorados BIGINT, bootstrap_executado BOOLEAN, produtos_analisados BIGINT, "
    "divergencias_encontradas BIGINT, registros_ajustados BIGINT, processados BIGINT, inseridos BIGINT, "
    "atualizados BIGINT, processadas BIGINT, unidades BIGINT, dt_from STRING, multi_cd BOOLEAN"
)


def normalized_role(c) -> F.Column:
    """Role stripped and lower-cased; NULL or empty is 'usuario'."""
    r = F.lower(strip(c))
    return F.when(r.isNull() | (r == ""), "usuario").otherwise(r)


def access_audit(users: DataFrame, tenants: DataFrame) -> DataFrame:
    """Per user: may sign in, and the first failing rule (super_admin skips the tenant rules)."""
    t = tenants.select("tenant_id", F.col("active").alias("_tenant_active"), F.lit(True).alias("_known"))
    u = users.join(t, "tenant_id", "left").withColumn("role", normalized_role(F.col("role")))
    admin = F.col("role") == "super_admin"
    reason = (F.when(~F.coalesce("active", F.lit(False)), "user_inactive")
              .when(admin, F.lit(None))
              .when(F.col("tenant_id").isNull(), "no_tenant")
              .when(F.col("_known").isNull(), "tenant_unknown")
              .when(~F.coalesce("_tenant_active", F.lit(False)), "tenant_inactive"))
    return u.select("user_id", "tenant_id", "email", "role", reason.isNull().alias("allowed"),
                    reason.alias("reason"))


def tenant_directory(tenants: DataFrame, users: DataFrame, role: str | None = None) -> DataFrame:
    """Tenants and their users, both sorted by name; ``role='admin'`` keeps administrators only."""
    u = users.select("tenant_id", F.col("user_id"), F.col("name").alias("user_name"), "email",
                     F.coalesce(strip("role"), F.lit("")).alias("role"), F.col("active").alias("user_active"))
    if role is not None:
        u = u.where(F.col("role") == role)
    return (tenants.select("tenant_id", F.col("name").alias("tenant_name"), F.col("active").alias("tenant_active"))
            .join(u, "tenant_id", "left")
            .orderBy("tenant_name", "tenant_id", "user_name", "user_id"))


def connection_health(tenants: DataFrame, connections: DataFrame, now: dt.datetime) -> DataFrame:
    """Per tenant: connected or not, newest connection, token expired, and token needing and allowing refresh."""
    nowc = F.lit(now).cast("timestamp")
    newest = last_per(connections, ["tenant_id"], ["connection_id"])
    j = tenants.select("tenant_id").join(newest, "tenant_id", "left")
    connected = F.col("connection_id").isNotNull()
    return j.select(
        "tenant_id", connected.alias("connected"), "connection_id", "account_id", "nickname", "expires_at",
        "has_refresh_token",
        F.when(connected, F.coalesce(F.col("expires_at") < nowc, F.lit(False))).alias("expired"),
        F.when(connected, F.coalesce(F.col("expires_at") <= nowc + F.expr("INTERVAL 2 MINUTES"), F.lit(True)))
        .alias("needs_refresh"))


def last_successful_runs(runs: DataFrame) -> DataFrame:
    """Latest successful run per tenant and type: finish time and window start (``$.dt_from``)."""
    ok = runs.where(F.col("status") == "SUCESSO")
    latest = last_per(ok, ["tenant_id", "type"], ["finished_at", "run_id"])
    return latest.select("tenant_id", "type", "run_id", "finished_at",
                         F.get_json_object("result_json", "$.dt_from").alias("dt_from"))


def run_results(runs: DataFrame) -> DataFrame:
    """Run history with the result JSON parsed into typed counters."""
    parsed = F.from_json("result_json", RUN_RESULT_SCHEMA)
    return runs.select("run_id", "tenant_id", "type", "status", "created_at", "started_at", "finished_at", "error",
                       parsed.alias("result")).select("*", "result.*").drop("result")


def tenant_readiness(tenants: DataFrame, users: DataFrame, connections: DataFrame, runs: DataFrame,
                     now: dt.datetime) -> DataFrame:
    """Per tenant, what keeps the night's jobs from serving it, run types that last failed, and the last sales run.

    Problems, in order: inactive; no_user (none is active); not_connected; token_lost (the newest connection's token
    expires within 2 minutes or at an unknown time, and can't be refreshed).
    """
    soon = F.lit(now + dt.timedelta(minutes=2)).cast("timestamp")
    staffed = users.groupBy("tenant_id").agg(F.bool_or(F.coalesce("active", F.lit(False))).alias("_staffed"))
    newest = connections.groupBy("tenant_id").agg(
        F.max_by(F.struct("expires_at", "has_refresh_token"), "connection_id").alias("_newest"))
    ended = runs.where(F.col("status").isin("SUCESSO", "ERRO") & F.col("finished_at").isNotNull())
    sold = F.when((F.col("type") == "PROCESSAR_VENDAS") & (F.col("status") == "SUCESSO"), F.col("finished_at"))
    by_type = ended.groupBy("tenant_id", "type").agg(
        F.max_by("status", F.struct("finished_at", "run_id")).alias("_last"), F.max(sold).alias("_sold"))
    history = by_type.groupBy("tenant_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("_last") == "ERRO", F.col("type")))).alias("_failing"),
        F.max("_sold").alias("last_sales_run"))
    lost = (F.coalesce(F.col("_newest.expires_at") <= soon, F.lit(True))
            & ~F.coalesce("_newest.has_refresh_token", F.lit(False)))
    problems = F.array_compact(F.array(
        F.when(~F.coalesce("active", F.lit(False)), "inactive"),
        F.when(~F.coalesce("_staffed", F.lit(False)), "no_user"),
        F.when(F.col("_newest").isNull(), "not_connected").when(lost, "token_lost")))
    found = tenants.select("tenant_id", "active")
    for more in (staffed, newest, history):
        found = found.join(more, "tenant_id", "left")
    none = F.array().cast("array<string>")
    return found.select("tenant_id", problems.alias("problems"), F.coalesce("_failing", none).alias("failing_types"),
                        "last_sales_run")


TENANT_READINESS_SQL = f"""
WITH last AS (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, type ORDER BY finished_at DESC, run_id DESC) AS rn
    FROM runs WHERE status IN ('SUCESSO', 'ERRO') AND finished_at IS NOT NULL
),
con AS (SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY connection_id DESC) AS rn FROM connections)
SELECT t.tenant_id,
       list_filter([
           CASE WHEN NOT t.active THEN 'inactive' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.tenant_id = t.tenant_id AND u.active) THEN 'no_user' END,
           CASE WHEN c.tenant_id IS NULL THEN 'not_connected'
                WHEN (c.expires_at IS NULL OR c.expires_at <= {ts_sql(DEFAULT_RUN_TIME)} + INTERVAL 2 MINUTE)
                     AND NOT COALESCE(c.has_refresh_token, false) THEN 'token_lost' END
       ], lambda x: x IS NOT NULL) AS problems,
       COALESCE((SELECT list(l.type ORDER BY l.type) FROM last l
                 WHERE l.tenant_id = t.tenant_id AND l.rn = 1 AND l.status = 'ERRO'), []) AS failing_types,
       (SELECT max(r.finished_at) FROM runs r WHERE r.tenant_id = t.tenant_id AND r.type = 'PROCESSAR_VENDAS'
        AND r.status = 'SUCESSO') AS last_sales_run
FROM tenants t LEFT JOIN con c ON c.tenant_id = t.tenant_id AND c.rn = 1
"""
