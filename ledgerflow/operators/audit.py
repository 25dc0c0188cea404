"""What became of each landed record, and which fields the event bodies carry.

Both reports read the typed table, so no body is parsed for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import first_match
from ledgerflow.operators.silver import COPY_ORDER, daily_batch, latest_copy
from ledgerflow.schemas import EVENT_FIELDS

#: JSON types of declared fields that are not text.
DECLARED_TYPES = {"amount": "number", "is_high_risk_country": "boolean"}


def batch_heads(typed: DataFrame) -> DataFrame:
    """For each transaction and daily run, the latest copy among the run's new loads, and the run of the next copy.

    Only these copies can have been picked by a run. An id has at most one
    for each run, however often it was delivered, so the window stays small.
    """
    fields = [f for f, _ in EVENT_FIELDS if f != "transaction_id"]
    copies = typed.filter("_body_ok").select("transaction_id", *COPY_ORDER, *fields, "_record_digest")
    heads = latest_copy(copies.withColumn("run_at", daily_batch()), batch=["run_at"])
    by_run = Window.partitionBy("transaction_id").orderBy("run_at")
    valid_run = F.when(F.col("amount") > 0, F.col("run_at"))
    return heads.select("transaction_id", "run_at", "_loaded_at", "_record_digest", valid_run.isNotNull().alias("valid"),
                        F.lead("run_at").over(by_run).alias("next_run"),
                        F.max(valid_run).over(Window.partitionBy("transaction_id")).alias("last_valid_run"))


def last_readings(heads: DataFrame) -> DataFrame:
    """For each load time the last daily run that read it.

    A run reads what is newer than silver's newest load. Loads that gave silver
    no row are therefore read again, until a newer load gives it one. One row
    for each load time, so the windows are over a small table.
    """
    loads = heads.groupBy("_loaded_at").agg(F.min("run_at").alias("run_at"), F.max("valid").alias("valid"))
    later = Window.orderBy("_loaded_at").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    settled = F.min(F.when(F.col("valid"), F.col("run_at"))).over(later)
    return loads.select("_loaded_at", F.coalesce(settled, F.max("run_at").over(Window.partitionBy())).alias("last_read"))


def record_fates(typed: DataFrame) -> DataFrame:
    """One row per distinct landed record: how often it landed, and what the daily silver runs made of it.

    ``current``: silver's row comes from it; ``replaced``: silver's row did
    after an earlier run; ``invalid``: the last run that read it picked it, but
    its amount is not above 0; ``outranked``: that run picked another copy;
    ``no_id`` and ``quarantined``: no run could take it.
    """
    heads = batch_heads(typed)
    picked_last = F.col("next_run").isNull() | (F.col("next_run") > F.col("last_read"))
    fate = first_match([(F.col("valid") & (F.col("run_at") == F.col("last_valid_run")), "current"),
                        (F.col("valid"), "replaced"), (picked_last, "invalid")])
    judged = heads.join(last_readings(heads), "_loaded_at").select("_record_digest", fate.alias("_fate"))
    records = typed.groupBy("_record_digest").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in ("partition_id", "sequence_number", "_loaded_at", "transaction_id", "_body_ok")])
    return records.join(judged, "_record_digest", "left").select(
        "partition_id", "sequence_number", "_loaded_at", "transaction_id", "copies",
        first_match([(~F.col("_body_ok"), "quarantined"), (F.col("transaction_id").isNull(), "no_id")],
                    F.coalesce("_fate", F.lit("outranked"))).alias("fate"))


def field_drift(typed: DataFrame) -> DataFrame:
    """The fields of event bodies by JSON type, with counts, load times and whether they are as declared.

    A declared field that a body lacks counts as ``missing``. Bodies are counted
    by their form first, of which there are few.
    """
    forms = typed.filter("_body_ok").groupBy("_field_types").agg(
        F.count(F.lit(1)).alias("bodies"), F.min("_loaded_at").alias("first"), F.max("_loaded_at").alias("last"))
    declared = F.create_map(*[F.lit(x) for f, _ in EVENT_FIELDS for x in (f, DECLARED_TYPES.get(f, "string"))])
    found = F.from_json("_field_types", "map<string,string>")
    absent = F.transform(F.array_except(F.map_keys(declared), F.map_keys(found)),
                         lambda f: F.struct(f.alias("key"), F.lit("missing").alias("value")))
    fields = (forms.select("bodies", "first", "last", F.explode(F.concat(F.map_entries(found), absent)).alias("e"))
              .groupBy(F.col("e.key").alias("field"), F.col("e.value").alias("json_type"))
              .agg(F.sum("bodies").alias("body_count"), F.min("first").alias("first_loaded_at"),
                   F.max("last").alias("last_loaded_at")))
    wanted = F.try_element_at(declared, F.col("field"))
    return fields.withColumn("expected", F.coalesce(F.col("json_type").isin("null") & wanted.isNotNull()
                                                    | (F.col("json_type") == wanted), F.lit(False)))
