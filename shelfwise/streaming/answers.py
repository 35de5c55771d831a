"""Planned listing status updates matched with the marketplace's answers while both stream in.

An answer is in time when it comes at most ``ANSWER_TIME`` after the request. Spark's own join of two streams drops
rows behind its watermark, so its result would depend on the order of arrival. Here every planned item and every
answer is kept as it lands, and only the notice that an item is overdue depends on how far the streams have come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.requests import parse_requests
from shelfwise.operators.status import plan_listing_status
from shelfwise.sources.tables import Tables
from shelfwise.streaming.feeds import batch_path, read_batches, read_feed_stream, read_state, run_folder

ANSWER_TIME = "2 minutes"
# The marketplace's clock may be behind by this much. Notices of overdue items look no further back for answers.
CLOCK_GAP = "1 hour"

ITEM_KEY = ["tenant_id", "seq", "item_id"]
PLANNED_DDL = "seq BIGINT, tenant_id BIGINT, sku_id BIGINT, item_id STRING, target STRING, requested_at TIMESTAMP"
ANSWERS_DDL = ("tenant_id BIGINT, seq BIGINT, item_id STRING, call_id BIGINT, received_at TIMESTAMP, "
               "http_status INT")
CLOCK_DDL = "requests_at TIMESTAMP, answers_at TIMESTAMP"


def planned_items(requests: DataFrame, tenants: DataFrame, skus: DataFrame, links: DataFrame) -> DataFrame:
    """One row per listing that the status requests plan to update, with the time of its request."""
    plans = plan_listing_status(parse_requests(requests), tenants, skus, links).plans
    return (plans.where(F.col("outcome") == "PLANNED")
            .join(requests.select("seq", F.col("received_at").alias("requested_at")), "seq")
            .select("seq", "tenant_id", "sku_id", F.explode("items").alias("i"), "requested_at")
            .select("seq", "tenant_id", "sku_id", "i.item_id", "i.target", "requested_at").distinct())


def status_answers(calls: DataFrame) -> DataFrame:
    return (calls.where(F.col("kind") == "status_update")
            .select("tenant_id", F.col("request_seq").alias("seq"), "item_id", "call_id", "received_at", "http_status"))


def _deadline() -> Column:
    return F.col("requested_at") + F.expr(f"INTERVAL {ANSWER_TIME}")


def settle_items(planned: DataFrame, answers: DataFrame) -> DataFrame:
    """The state of each planned item: what the last answer in time says, and how many came too late.

    Late answers are only counted. Answers for items that nobody planned to update are ignored.
    """
    in_time = F.col("received_at") <= _deadline()
    last = F.max_by(F.struct("received_at", "http_status"), F.when(in_time, F.col("call_id")))
    applied = F.coalesce(F.col("_last.http_status") < 400, F.lit(False))
    return (planned.join(answers, ITEM_KEY, "left")
            .groupBy("seq", "tenant_id", "sku_id", "item_id", "target")
            .agg(last.alias("_last"), F.count_if(in_time).alias("_in_time"), F.count_if(~in_time).alias("late_receipts"))
            .select("seq", "tenant_id", "sku_id", "item_id", "target",
                    F.when(F.col("_in_time") == 0, "no_answer").when(applied, "applied").otherwise("failed")
                    .alias("state"),
                    F.when(F.col("_in_time") > 0, F.col("_last.received_at")).alias("answered_at"), "late_receipts"))


class StatusAnswerStream:
    """Follows planned status updates until they are answered or overdue.

    Each batch adds its planned items and its answers. Items whose time is over, with no answer in time so far, are
    written as ``overdue`` of the batch, once each. The time is that of the slower of the two streams. Only items that
    still wait are carried from batch to batch, and they stay few: none waits longer than ``ANSWER_TIME``.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, folder: str | None = None,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.tables_dir = tables_dir
        self.folder = folder or run_folder(spark, "status_answers")
        self.max_files = max_files_per_trigger

    def _feeds(self) -> DataFrame:
        """Both feeds as one stream; each row has one of the two structs."""
        requests = read_feed_stream(self.spark, self.tables_dir, "requests", self.max_files)
        calls = read_feed_stream(self.spark, self.tables_dir, "marketplace_calls", self.max_files)
        # The path says what a status request is about; bodies and uploaded files stay out of the batch.
        requests = requests.select(*[
            F.lit(None).cast(field.dataType).alias(field.name) if field.name in ("body", "file_name", "content")
            else F.col(field.name) for field in requests.schema])
        return (requests.select(F.struct("*").alias("request"))
                .unionByName(calls.select(F.struct("*").alias("call")), allowMissingColumns=True))

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        t = self.t
        batch = batch.persist()
        requests = batch.where(F.col("request").isNotNull()).select("request.*")
        calls = batch.where(F.col("call").isNotNull()).select("call.*")
        planned_items(requests, t.tenants, t.skus, t.links).write.mode("overwrite").parquet(
            batch_path(self.folder, "planned", batch_id))
        status_answers(calls).write.mode("overwrite").parquet(batch_path(self.folder, "answers", batch_id))

        clock = read_state(self.spark, self.folder, "clock", batch_id, self.spark.createDataFrame([], CLOCK_DDL))
        seen = batch.agg(F.max("request.received_at").alias("requests_at"), F.max("call.received_at").alias("answers_at"))
        now = clock.unionByName(seen).agg(F.max("requests_at"), F.max("answers_at")).first()
        batch.unpersist()

        new = self.spark.read.schema(PLANNED_DDL).parquet(batch_path(self.folder, "planned", batch_id))
        waiting = read_state(self.spark, self.folder, "waiting", batch_id, self.spark.createDataFrame([], PLANNED_DDL))
        waiting = waiting.unionByName(new)
        over = F.lit(False) if None in now else _deadline() < F.lit(min(now))
        due = waiting.where(over)
        first = due.agg(F.min("requested_at")).first()[0]
        answers = self.answers(batch_id)
        if first is not None:  # so that files of older answers are skipped
            earliest = F.lit(first) - F.expr(f"INTERVAL {CLOCK_GAP}")
            answers = answers.where(F.col("received_at").between(earliest, F.lit(min(now))))
        due_answers = answers.withColumnRenamed("received_at", "_at").select(*ITEM_KEY, "_at")
        overdue = (due.join(due_answers, ITEM_KEY, "left").groupBy(*due.columns)
                   .agg(F.count_if(F.col("_at") <= _deadline()).alias("_in_time"))
                   .where(F.col("_in_time") == 0).drop("_in_time"))
        for name, table in {
            "overdue": overdue,
            "waiting": waiting.where(~over),
            "clock": self.spark.createDataFrame([tuple(now)], CLOCK_DDL),
        }.items():
            table.write.mode("overwrite").parquet(batch_path(self.folder, name, batch_id))

    def run(self) -> "StatusAnswerStream":
        (self._feeds().writeStream.foreachBatch(self._apply).option("checkpointLocation", f"{self.folder}/_checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
        return self

    def answers(self, last_batch: int | None = None) -> DataFrame:
        found = read_batches(self.spark, self.folder, "answers", f"{ANSWERS_DDL}, batch_id BIGINT")
        return (found if last_batch is None else found.where(F.col("batch_id") <= last_batch)).drop("batch_id")

    def overdue(self) -> DataFrame:
        """Items reported as unanswered, with the batch that did so."""
        return read_batches(self.spark, self.folder, "overdue", f"{PLANNED_DDL}, batch_id BIGINT")

    def settled(self) -> DataFrame:
        """The state of every planned item so far."""
        planned = read_batches(self.spark, self.folder, "planned", f"{PLANNED_DDL}, batch_id BIGINT").drop("batch_id")
        return settle_items(planned, self.answers())


def stream_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each planned status update, once both streams are read."""
    return StatusAnswerStream(spark, tables_dir).run().settled()


STREAM_RECEIPTS_SQL = r"""
WITH planned AS (
    SELECT DISTINCT r.seq, r.tenant_id, s.sku_id, l.item_id, r.received_at + INTERVAL 2 MINUTE AS deadline,
           CASE WHEN COALESCE(s.central_stock, 0) <= 0 THEN 'paused' ELSE 'active' END AS target
    FROM requests r
    JOIN skus s ON s.tenant_id = r.tenant_id AND s.active
     AND s.sku_id = TRY_CAST(regexp_extract(r.path, '^/sku/([0-9]+)/sincronizar$', 1) AS BIGINT)
    JOIN links l ON l.tenant_id = s.tenant_id AND l.sku_id = s.sku_id
    LEFT JOIN tenants t ON t.tenant_id = r.tenant_id
    WHERE r.method = 'POST' AND NOT COALESCE(t.multi_warehouse, false)
),
answer AS (
    SELECT p.seq, p.item_id, c.received_at, c.http_status, c.received_at <= p.deadline AS in_time,
           row_number() OVER (PARTITION BY p.seq, p.item_id, c.received_at <= p.deadline ORDER BY c.call_id DESC) AS rn,
           COUNT(*) OVER (PARTITION BY p.seq, p.item_id, c.received_at <= p.deadline) AS n
    FROM planned p
    JOIN marketplace_calls c ON c.kind = 'status_update' AND c.tenant_id = p.tenant_id AND c.request_seq = p.seq
     AND c.item_id = p.item_id
)
SELECT p.seq, p.tenant_id, p.sku_id, p.item_id, p.target,
       CASE WHEN a.rn IS NULL THEN 'no_answer' WHEN a.http_status < 400 THEN 'applied' ELSE 'failed' END AS state,
       a.received_at AS answered_at, COALESCE(late.n, 0) AS late_receipts
FROM planned p
LEFT JOIN answer a ON a.seq = p.seq AND a.item_id = p.item_id AND a.in_time AND a.rn = 1
LEFT JOIN answer late ON late.seq = p.seq AND late.item_id = p.item_id AND NOT late.in_time AND late.rn = 1
"""
