"""Pipeline and model run webhooks: normalized runs, failure alerts and health.

Two payload shapes arrive. Shape 1 carries ``source``, ``pipeline_name``,
``status``, ``error_message`` and ``run_time``; shape 2 carries ``data`` with
``jobName``, ``runStatus``, ``runStatusMessage`` and ``runFinishedAt`` from the
model-build service. Statuses compare case-insensitively and map to
succeeded, failed, cancelled or running.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.columns import parse_iso_timestamp, safe_divide, single_json_value

# Source name given to shape-2 payloads (the model-build service).
MODEL_BUILD_SOURCE = "dbt Cloud"

# Raw status words (lower case) and the normalized status they mean.
STATUS_WORDS = {
    "succeeded": "succeeded", "success": "succeeded",
    "failed": "failed", "errored": "failed",
    "cancelled": "cancelled",
    "inprogress": "running", "running": "running",
}

# Tie-break when runs at the same time disagree: the higher wins.
STATUS_PRIORITY = {"failed": 4, "cancelled": 3, "running": 2, "succeeded": 1}


def _text(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def _has(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant").isNotNull()


def normalize_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads of either shape as ``source, pipeline_name, status, error_message,
    run_time`` text plus ``status_norm``; other payloads are skipped."""
    text = F.col("payload")
    v = F.when(text.rlike(r"^\s*\{"), single_json_value(text))
    df = payloads.withColumn("_v", v).filter(F.col("_v").isNotNull())
    shape1 = _has(F.col("_v"), "$.source")
    shape2 = _has(F.col("_v"), "$.data")

    def pick(p1: str, p2: str) -> Column:
        return F.when(shape1, _text(F.col("_v"), p1)).otherwise(_text(F.col("_v"), p2))

    out = df.filter(shape1 | shape2).select(
        *[c for c in payloads.columns],
        F.when(shape1, _text(F.col("_v"), "$.source")).otherwise(F.lit(MODEL_BUILD_SOURCE)).alias("source"),
        pick("$.pipeline_name", "$.data.jobName").alias("pipeline_name"),
        pick("$.status", "$.data.runStatus").alias("status"),
        pick("$.error_message", "$.data.runStatusMessage").alias("error_message"),
        pick("$.run_time", "$.data.runFinishedAt").alias("run_time"))
    mapping = F.create_map(*[F.lit(x) for kv in STATUS_WORDS.items() for x in kv])
    return out.withColumn("status_norm", mapping[F.lower(F.trim(F.col("status")))])


def _message() -> Column:
    return F.format_string("Pipeline failure\nSource: %s\nPipeline: %s\nError: %s\nTime: %s",
                           "source", "pipeline_name", "error_message", "run_time")


def failure_alerts(payloads: DataFrame) -> DataFrame:
    """One alert per failed-run payload, with the rendered chat message."""
    runs = normalize_payloads(payloads).filter(F.col("status_norm") == "failed")
    fields = ["source", "pipeline_name", "status", "error_message", "run_time"]
    runs = runs.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in fields})
    return runs.select("payload_id", *fields, _message().alias("message"))


ALERT = ", ".join(f"{c} string" for c in ("source", "pipeline_name", "status", "error_message", "run_time", "message"))


def failure_alert(spark: SparkSession, source: str, pipeline: str, error: str, at: dt.datetime) -> DataFrame:
    """The alert row of one failed run, with its rendered message."""
    named = {"source": source, "pipeline_name": pipeline, "status": "Failed", "error_message": error,
             "run_time": at.strftime("%Y-%m-%dT%H:%M:%SZ")}
    return spark.range(1).select(*[F.lit(v).alias(c) for c, v in named.items()]).withColumn("message", _message())


def distinct_runs(payloads: DataFrame) -> DataFrame:
    """Normalized runs with retried webhooks (equal payload text) counted once."""
    unique = payloads.groupBy("payload").agg(F.min("payload_id").alias("payload_id"))
    return normalize_payloads(unique).withColumn("run_ts", parse_iso_timestamp("run_time"))


def run_health(payloads: DataFrame) -> DataFrame:
    """Per pipeline: source and status of the latest run, run count, last success."""
    runs = distinct_runs(payloads)
    prio = F.create_map(*[F.lit(x) for kv in STATUS_PRIORITY.items() for x in kv])[F.col("status_norm")]
    latest = F.max(F.struct("run_ts", prio.alias("_p"), "status_norm", "source")).alias("_l")
    return (runs.groupBy("pipeline_name").agg(
        latest, F.count(F.lit(1)).alias("runs"),
        F.max("run_ts").alias("last_run_time"),
        F.max(F.when(F.col("status_norm") == "succeeded", F.col("run_ts"))).alias("last_success_time"))
        .select("pipeline_name", F.col("_l.source").alias("source"), "runs", "last_run_time",
                F.col("_l.status_norm").alias("last_status"), "last_success_time"))


def run_failures_daily(payloads: DataFrame) -> DataFrame:
    """Per pipeline and run date: runs, failures, cancellations and failure rate."""
    runs = distinct_runs(payloads)
    return (runs.groupBy("pipeline_name", F.to_date("run_ts").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status_norm") == "failed").alias("failures"),
        F.count_if(F.col("status_norm") == "cancelled").alias("cancelled"))
        .withColumn("failure_rate", safe_divide("failures", "runs")))


def pipeline_health(run_log: DataFrame) -> DataFrame:
    """Last status, last run time and last success per source of a run log
    (``source_name, status, run_time``)."""
    return run_log.groupBy("source_name").agg(
        F.max_by("status", "run_time").alias("last_status"),
        F.max("run_time").alias("last_run_time"),
        F.max(F.when(F.upper("status") == "SUCCESS", F.col("run_time"))).alias("last_success_time"))
