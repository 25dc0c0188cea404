"""Typing raw transaction capture records into bronze rows.

A raw record carries the event as UTF-8 JSON bytes. Bronze reads each of the
nine event fields by a fixed schema; a record whose body is not a JSON object
is quarantined, and a present value that cannot be read as its type becomes
NULL and is reported under ``bad_<field>``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import parse_iso_timestamp, parse_us_time, single_json_value
from ledgerflow.schemas import BRONZE_COLUMNS, EVENT_FIELDS

RAW_COLUMNS = ["sequence_number", "partition_id", "offset", "enqueued_time_utc", "body", "capture_file",
               "_loaded_at"]



_DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse_enqueued_time(text) -> Column:
    """Broker enqueue time text, e.g. ``1/13/2024 1:06:17 PM`` (UTC), as ``timestamp_ntz``."""
    col = F.col(text) if isinstance(text, str) else text
    return parse_us_time(col)


def _typed_value(name: str, kind: str) -> Column:
    """Typed value of one body key from its staged raw value, kind and text."""
    vtype, text = F.col(f"_k_{name}"), F.col(f"_s_{name}")
    is_string = vtype == F.lit("STRING")
    if kind == "string":
        return F.when(is_string, text)
    if kind == "double":
        is_number = vtype.isin(*_NUMERIC_TYPES) | vtype.startswith("DECIMAL")
        return (F.when(is_number, text.try_cast("double"))
                .when(is_string & text.rlike(_DECIMAL_TEXT), text.try_cast("double")))
    if kind == "boolean":
        return (F.when((vtype == F.lit("BOOLEAN")) | is_string, F.when(text == "true", F.lit(True))
                       .when(text == "false", F.lit(False))))
    if kind == "timestamp_ntz":
        return F.when(is_string, parse_iso_timestamp(text))
    raise ValueError(f"unsupported field type {kind}")


def field_types(v: Column) -> Column:
    """The keys of a JSON object and the JSON types of their values, as JSON text.

    Bodies of one form give one text, so the column takes hardly any space.
    """
    def json_type(_key: Column, value: Column) -> Column:
        kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
        named = [F.when(kind == k, name) for k, name in _JSON_TYPES.items()]
        return F.coalesce(*named, F.lit("number"))
    return F.to_json(F.transform_values(v.cast("map<string,variant>"), json_type))


def type_transactions(raw: DataFrame, extra_string_fields: Sequence[str] = ()) -> DataFrame:
    """Every raw row with its typed fields, ``_body_ok`` and ``_bad_fields``.

    ``_body_ok`` is false when the body is not UTF-8 JSON holding an object;
    ``_bad_fields`` lists the fields whose present value could not be typed.
    Extra keys (such as a later ``channel``) are read as text when named.
    ``_field_types`` names each key of the body with its JSON type.

    The work is staged in projections (parse once, extract each key once,
    then type) so every JSON value is decoded a single time per row.
    """
    fields = list(EVENT_FIELDS) + [(f, "string") for f in extra_string_fields]
    text = F.col("body").cast("string")
    looks_like_object = F.is_valid_utf8(text) & text.rlike(r"^\s*\{")
    df = raw.withColumn("_v", F.when(looks_like_object, single_json_value(text)))
    df = df.withColumns({f"_r_{n}": F.try_variant_get("_v", f"$.{n}", "variant") for n, _ in fields})
    staged = {}
    for n, _ in fields:
        staged[f"_k_{n}"] = F.schema_of_variant(f"_r_{n}")
        staged[f"_s_{n}"] = F.try_variant_get(f"_r_{n}", "$", "string")
        staged[f"_p_{n}"] = F.col(f"_r_{n}").isNotNull() & ~F.is_variant_null(f"_r_{n}")
    df = df.withColumns(staged)
    values = {n: _typed_value(n, kind).cast(kind) for n, kind in fields}
    df = df.withColumns(values)
    bads = [F.when(F.col(f"_p_{n}") & F.col(n).isNull(), F.lit(f"bad_{n}")) for n, _ in EVENT_FIELDS]
    df = df.withColumns({
        "_body_ok": F.col("_v").isNotNull(),
        "_field_types": field_types(F.col("_v")),
        "enqueued_at": parse_enqueued_time("enqueued_time_utc"),
        "_bad_fields": F.filter(F.array(*bads), lambda x: x.isNotNull()),
    })
    helpers = [c for c in df.columns if c.startswith(("_r_", "_k_", "_s_", "_p_"))] + ["_v"]
    return df.drop(*helpers)


def bronze_transactions(raw: DataFrame, extra_string_fields: Sequence[str] = ()) -> DataFrame:
    """Typed bronze rows: quarantined bodies left out, repeated rows kept."""
    typed = type_transactions(raw, extra_string_fields)
    return typed.filter("_body_ok").select(*BRONZE_COLUMNS, *extra_string_fields)


def quarantined_records(raw: DataFrame) -> DataFrame:
    """Raw records that cannot be typed in full, with their reasons, for inspection."""
    return quarantined_from_typed(type_transactions(raw), raw.columns)


def quarantined_from_typed(typed: DataFrame, raw_columns=None) -> DataFrame:
    """Quarantined records of an already typed raw table."""
    reasons = F.when(~F.col("_body_ok"), F.array(F.lit("unparseable_body"))).otherwise(F.col("_bad_fields"))
    cols = raw_columns or [c for c in typed.columns if c in RAW_COLUMNS]
    return typed.withColumn("reasons", reasons).filter(F.size("reasons") > 0).select(*cols, "reasons")


def quarantine_report(raw: DataFrame) -> DataFrame:
    """Rows and first load time per quarantine reason."""
    return quarantine_report_from_typed(type_transactions(raw))


def quarantine_report_from_typed(typed: DataFrame) -> DataFrame:
    return (quarantined_from_typed(typed, ["_loaded_at"])
            .select(F.explode("reasons").alias("reason"), "_loaded_at")
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("_loaded_at").alias("first_loaded_at")))


def peek_raw(bronze: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """Any ``n`` typed rows (the first ``n`` by ``order_by`` when given): id,
    amount, currency, country and load time."""
    cols = bronze.select("transaction_id", "amount", "currency", "country", "_loaded_at")
    if order_by is not None:
        cols = cols.orderBy(order_by)
    return cols.limit(n)
