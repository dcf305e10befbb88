"""Cumulative device counters (turnstiles) turned into per-reading increments.

A device reports a running total every few hours.  The activity between two
readings is the later total minus the earlier one.  Counters reset, jump and run
backwards, so increments outside a plausible range are dropped afterwards.

The difference is taken over each device's whole history before any filter, so
the first reading of a period gets its increment from the last reading before
it, and a rejected reading still serves as its successor's predecessor.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEVICE_KEY = ("ca", "unit", "scp")


def counter_deltas(
    readings: DataFrame,
    keys: Sequence[str] = DEVICE_KEY,
    order: str = "reading_time",
    value: str = "entries",
    out: str = "delta",
    bucket: str | None = "month",
    spans: Sequence[tuple[_dt.date, _dt.date]] | None = None,
    since: str | None = None,
) -> DataFrame:
    """Each reading minus the same device's previous reading; NULL for its first.

    Readings are ordered by ``order`` then ``value``, so tied readings give a
    defined result and an exact repeat gives 0.

    With ``bucket`` set (a ``date_trunc`` unit), the window runs per device and
    time bucket rather than per device, so one device with an outsized share of
    all readings is spread over many tasks.  The first reading of each bucket
    takes its predecessor from the last reading of the device's previous
    non-empty bucket, found from a small per-(device, bucket) aggregate.  With
    ``bucket=None`` it is one window per device.

    ``spans`` (closed date ranges) limits the output to readings in buckets that
    overlap one of them.  Whole buckets are kept and predecessors still come
    from the whole history, so every returned increment is exact, while only
    the kept buckets' readings are shuffled and sorted for the window.  Buckets
    then last a day or longer.

    ``since`` names an added column with the previous reading's ``order`` value.
    """
    keys = list(keys)
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(order, value)
        added = {out: F.col(value) - F.lag(value).over(w)} | ({since: F.lag(order).over(w)} if since else {})
        whole = readings.withColumns(added)
        if spans:
            return whole.where(_any([F.to_date(order).between(F.lit(a), F.lit(z)) for a, z in spans]))
        return whole

    b = "_bucket"
    present = F.col(order).isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    history = readings.where(present).withColumn(b, F.date_trunc(bucket, F.col(order)))
    # A filter beside the scan works out the bucket anew at each mention, so it is named once.
    in_spans = F.array_contains(_bucket_starts(bucket, spans), F.col(b)) if spans else F.lit(True)
    r = history.where(in_spans)
    w = Window.partitionBy(*keys, b).orderBy(order, value)
    r = r.withColumns({"_prev": F.lag(value).over(w)} | ({"_before": F.lag(order).over(w)} if since else {}))

    # The last reading of each (device, bucket) in (time, value) order, from a
    # hash aggregate that combines map-side: no second shuffle of raw rows.
    micros = wall_clock_micros(F.col(order))
    ends = history.groupBy(*keys, b).agg(
        F.max(_order_key(micros, F.col(value))).alias("_k"), F.max(micros).alias("_m"), F.max(order).alias("_last")
    )
    last = (F.col("_k") - F.col("_m").cast(_KEY) * _shift() - _offset()).cast("bigint")
    # One row per device and bucket, so the window per device is small.
    wb = Window.partitionBy(*keys).orderBy(b)
    edges = ends.select(*keys, b, F.lag(last).over(wb).alias("_edge"), F.lag("_last").over(wb).alias("_edge_time"))
    edges = edges.where(in_spans)
    # Device keys and buckets are never NULL here, so a plain equi-join on the
    # window's own partitioning keys lets the readings keep their partitioning.
    joined = r.join(edges, [*keys, b], "left")
    return joined.select(
        *[F.col(c) for c in readings.columns],
        (F.col(value) - F.coalesce(F.col("_prev"), F.col("_edge"))).alias(out),
        *([F.coalesce("_before", "_edge_time").alias(since)] if since else []),
    )


def _bucket_starts(unit: str, spans: Sequence[tuple[_dt.date, _dt.date]]):
    """Starts of all buckets that overlap a span, as a constant array."""
    def first_day(d: _dt.date):
        return F.to_date(F.date_trunc(unit, F.lit(d)))

    step = F.expr("interval 3 months" if unit == "quarter" else f"interval 1 {unit}")
    return F.concat(*[F.sequence(first_day(a), first_day(z), step) for a, z in spans]).cast("array<timestamp>")


def _any(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


_KEY = "decimal(38,0)"


def _shift():
    return F.lit(str(10**20)).cast(_KEY)


def _offset():
    return F.lit(str(2**63)).cast(_KEY)


def wall_clock_micros(ts) -> "F.Column":
    """Microseconds of a wall-clock time since 1970-01-01 00:00, with no time zone involved."""
    day = F.unix_date(F.to_date(ts)).cast("bigint") * 86_400_000_000
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * 1_000_000
    seconds = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    return day + clock + seconds


def _order_key(micros, value) -> "F.Column":
    """One decimal whose order is (time, value) order: micros * 10^20 + (value + 2^63)."""
    return micros.cast(_KEY) * _shift() + (value.cast(_KEY) + _offset())


def plausible(df: DataFrame, col: str = "delta", low: int = 0, high: int = 6000) -> DataFrame:
    """Rows with ``low < col < high``; NULL and out-of-range values are dropped, not clamped."""
    return df.where((F.col(col) > low) & (F.col(col) < high))


def daily_sum(df: DataFrame, date: str = "date", measure: str = "delta", out: str = "count") -> DataFrame:
    """Sum of ``measure`` per day across all devices; partial sums are combined map-side."""
    return df.groupBy(date).agg(F.sum(measure).alias(out))
