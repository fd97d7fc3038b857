"""Joins and counts along a time axis: latest earlier event, and overlapping intervals.

Both cut the axis into spans of fixed length.  Work inside a span needs only its
own rows, and one row per span carries the rest over, so a key with very many rows
is dealt over as many tasks as it has spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowforge.session import reliable_checkpoint

SPAN_SECONDS = 3600


def _span(time: str | Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(seconds * 1_000_000))


def asof_join(
    rows: DataFrame, events: DataFrame, key: str, time: str, take: Sequence[str], prefix: str = "last_",
    span_seconds: int = SPAN_SECONDS,
) -> DataFrame:
    """Each of ``rows`` with the latest of ``events`` of the same key that is strictly earlier.

    Adds the event's time and its ``take`` columns under ``prefix``; they are null
    where no earlier event exists and for rows without a key or a time.  Of events
    at the same time the one with the least ``take`` values counts, so repeated
    events change nothing.  All rows come back, repeats included.
    """
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    event = F.struct(F.col(time), *take)
    single = events.where(known).groupBy(key, time).agg(F.min(F.struct(*take)).alias("_t")).select(key, time, "_t.*")
    row = F.struct(*(F.col(c) for c in rows.columns))
    offered = single.select(key, time, event.alias("_event"))
    asking = rows.where(known).select(key, time, row.alias("_row"))
    both = reliable_checkpoint(
        asking.unionByName(offered, allowMissingColumns=True).withColumn("_span", _span(time, span_seconds))
    )
    earlier = Window.partitionBy(key, "_span").orderBy(F.unix_micros(time)).rangeBetween(Window.unboundedPreceding, -1)
    inside = both.withColumn("_near", F.last("_event", ignorenulls=True).over(earlier)).where("_row is not null")
    # The last event of each span, carried on to the spans after it.
    spans = both.groupBy(key, "_span").agg(F.max("_event").alias("_event"))
    before = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(key, "_span", F.last("_event", ignorenulls=True).over(before).alias("_far"))
    latest = F.coalesce("_near", "_far")
    found = [latest[c].alias(f"{prefix}{c}") for c in (time, *take)]
    matched = inside.join(carried, [key, "_span"]).select("_row.*", *found)
    return matched.unionByName(rows.where(~known), allowMissingColumns=True)


def count_overlaps(intervals: DataFrame, start: str, end: str, name: str, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Add the number of other intervals that share at least one instant with each, both ends included.

    An interval overlaps all that started until its end, but for those that ended
    before its start.  Both numbers are running totals over the time axis, so no
    pairs are built and long intervals cost no more than short ones.  Intervals need
    both ends, the start not after the end.
    """
    mark = lambda column, started, ended: intervals.select(
        F.col(column).alias("_at"), F.lit(started).alias("_s"), F.lit(ended).alias("_e")
    )
    moments = mark(start, 1, 0).union(mark(end, 0, 1)).groupBy("_at").agg(F.sum("_s").alias("_s"), F.sum("_e").alias("_e"))
    moments = reliable_checkpoint(moments.withColumn("_span", _span("_at", span_seconds)))
    until = Window.partitionBy("_span").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    # One row per span of time, however many intervals there are.
    before = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = moments.groupBy("_span").agg(F.sum("_s").alias("_s"), F.sum("_e").alias("_e")).select(
        "_span", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_s", "_e"))
    )
    totals = reliable_checkpoint(
        moments.withColumns({"_started": F.sum("_s").over(until), "_ended": F.sum("_e").over(until) - F.col("_e")})
        .join(spans, "_span")
        .select("_at", (F.col("_started") + F.col("_s_before")).alias("_started"), (F.col("_ended") + F.col("_e_before")).alias("_ended"))
    )
    started = totals.select(F.col("_at").alias(end), "_started")
    ended = totals.select(F.col("_at").alias(start), "_ended")
    counted = intervals.join(started, end).join(ended, start)
    return counted.select(*intervals.columns, (F.col("_started") - F.col("_ended") - 1).alias(name))
