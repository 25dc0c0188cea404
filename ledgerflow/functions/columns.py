"""Scalar expressions shared by the operators.

All helpers build Catalyst expressions, so they run inside whole-stage
codegen and never call back into Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_lit(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal that no process or session time zone shifts."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def safe_divide(a, b, alt: float = 0.0) -> Column:
    """``a / b``, or ``alt`` when the divisor is zero or NULL."""
    return F.coalesce(F.try_divide(_col(a).cast("double"), _col(b).cast("double")),
                      F.lit(alt).cast("double"))


def day_start(ts) -> Column:
    """Cut a timestamp to midnight and keep it a ``timestamp_ntz``."""
    return _col(ts).cast("date").cast("timestamp_ntz")


def shift_days(d, n: int) -> Column:
    """Move a date by whole days."""
    return F.date_add(_col(d), n)


def first_match(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """Searched CASE: the value of the first rule whose condition holds."""
    expr = None
    for cond, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def stamp_time(now: dt.datetime | None = None) -> Column:
    """Current UTC wall-clock time, or an injected ``now`` for reproducible runs."""
    if now is None:
        return now_utc()
    return ntz_lit(now)


def null_safe_differs(cols: Iterable[str], left: str = "l", right: str = "r") -> Column:
    """True when any of ``cols`` differs between two aliased sides; NULL equals NULL."""
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return out


def next_scheduled_run(ts, hour: int, first_run: dt.datetime) -> Column:
    """The first daily run at ``hour``:00 that is at or after ``ts``.

    Rows stamped before ``first_run`` are taken by the first run.
    """
    t = _col(ts)
    shifted = t - F.make_dt_interval(F.lit(0), F.lit(hour))
    run = shifted.cast("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hour))
    run = F.when(run < t, run + F.make_dt_interval(F.lit(1))).otherwise(run)
    return F.greatest(run, ntz_lit(first_run))


def floor_to_schedule(ts, hour: int, first_run: dt.datetime) -> Column:
    """The latest daily run at ``hour``:00 at or before ``ts``; NULL before ``first_run``."""
    t = _col(ts)
    shifted = t - F.make_dt_interval(F.lit(0), F.lit(hour))
    run = shifted.cast("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hour))
    return F.when(run >= ntz_lit(first_run), run)


_ZERO_OFFSET = r"(Z|[+-]00:?00)$"
_OFFSET = r"([+-])(\d{2}):?(\d{2})$"


def parse_iso_timestamp(text) -> Column:
    """ISO-8601 text to a UTC ``timestamp_ntz``; NULL when unreadable.

    A zero offset (``Z``, ``+00:00``) is dropped; another offset is applied so
    the result is UTC; text without an offset is taken as UTC already.
    """
    t = F.trim(_col(text))
    local = F.regexp_replace(t, _OFFSET + "|Z$", "")
    local_ts = local.try_cast("timestamp_ntz")
    sign = F.regexp_extract(t, _OFFSET, 1)
    minutes = (F.regexp_extract(t, _OFFSET, 2).try_cast("int") * 60
               + F.regexp_extract(t, _OFFSET, 3).try_cast("int"))
    shifted = local_ts - F.make_dt_interval(F.lit(0), F.lit(0),
                                            F.when(sign == "-", -minutes).otherwise(minutes))
    return (F.when(t.rlike(_ZERO_OFFSET), local_ts)
            .when(t.rlike(_OFFSET), shifted)
            .otherwise(local_ts))


def parse_bookmark_time(text) -> Column:
    """A bookmark value as a UTC time.

    Accepts ISO-8601 with ``Z`` or an offset, date and time without zone (``T``
    or a space between them), or a plain date meaning midnight.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), t.try_cast("date").cast("timestamp_ntz")) \
        .otherwise(parse_iso_timestamp(t))


def iso_utc_text(ts, zone_suffix: str = "Z", micros: bool = False) -> Column:
    """Render a UTC ``timestamp_ntz`` as ISO-8601 text with a zone suffix."""
    text = _col(ts).cast("string")
    fraction = F.rpad(F.regexp_extract(text, r"\.(\d+)$", 1), 6, "0")
    parts = [F.translate(F.substring(text, 1, 19), " ", "T"), *([F.lit("."), fraction] if micros else [])]
    return F.concat(*parts, F.lit(zone_suffix))


def extract_field(v, path: str, type_: str = "string", strict: bool = False) -> Column:
    """Path access into a variant, cast to ``type_``; NULL for a missing key or JSON null.

    Keys are case-sensitive. With ``strict`` an unreadable value raises, as a
    cast would; otherwise it gives NULL.
    """
    getter = F.variant_get if strict else F.try_variant_get
    return getter(_col(v), path if path.startswith("$") else f"$.{path}", type_)


def hour_start(ts) -> Column:
    """Cut a ``timestamp_ntz`` to the hour, independent of the session time zone."""
    t = _col(ts)
    return t.cast("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(t))


def window_start(ts, seconds: int) -> Column:
    """Cut a ``timestamp_ntz`` to windows of so many seconds from midnight, independent of the session time zone."""
    t = _col(ts)
    return (t.cast("date").cast("timestamp_ntz")
            + F.make_dt_interval(secs=F.floor(_seconds_of_day(t) / seconds) * seconds))


def _seconds_of_day(t: Column) -> Column:
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.date_part(F.lit("SECOND"), t)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds (fractional) for two ``timestamp_ntz`` values.

    Built from whole days and seconds of the day, so no session time zone
    (and no daylight-saving gap) can shift it, and subtracted as decimals, so
    a whole number of seconds stays whole.
    """
    a, b = _col(later), _col(earlier)
    days = F.unix_date(a.cast("date")) - F.unix_date(b.cast("date"))
    return (days.cast("long") * 86400 + _seconds_of_day(a) - _seconds_of_day(b)).cast("double")


def utc_wall_clock(instant) -> Column:
    """The UTC wall-clock time (``timestamp_ntz``) of a zoned timestamp, whatever
    the session time zone."""
    return F.to_utc_timestamp(_col(instant), F.current_timezone()).cast("timestamp_ntz")


def now_utc() -> Column:
    """The current UTC wall-clock time."""
    return utc_wall_clock(F.current_timestamp())


_US_TIME = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2}) ([AaPp][Mm])\s*$"


def parse_us_time(text) -> Column:
    """``M/D/YYYY h:mm:ss AM`` text (a UTC time) to ``timestamp_ntz``; NULL when invalid."""
    t = _col(text)
    part = [F.regexp_extract(t, _US_TIME, i) for i in range(1, 8)]
    h12 = part[3].try_cast("int")
    pm = F.upper(part[6]) == "PM"
    hour = F.when(h12 == 12, F.when(pm, F.lit(12)).otherwise(F.lit(0))).otherwise(
        F.when(pm, h12 + 12).otherwise(h12))
    ok = t.rlike(_US_TIME) & h12.between(1, 12)
    return F.when(ok, F.try_make_timestamp_ntz(part[2].try_cast("int"), part[0].try_cast("int"), part[1].try_cast("int"),
                                               hour, part[4].try_cast("int"), part[5].try_cast("decimal(16,6)")))


def single_json_value(text: Column) -> Column:
    """The JSON value of ``text`` when it holds exactly one value, else NULL.

    Wrapping the text in brackets makes the parser reject a second value or
    trailing text, which it would otherwise ignore.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    return F.when(F.size(items) == 1, items[0])
