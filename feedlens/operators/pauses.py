"""Sessions and silences: where the events of a key pause, without sorting a key's events in one task.

Times are whole microseconds. They are dealt into slots as long as the longest pause
that still counts as none. Two events of one slot are never further apart than that,
so each slot is summed up by its first and last event before anything is shuffled, and
pauses can only lie between slots. Summaries of the same slot can be merged, which
makes them fit for streams as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000
DAY = 24 * HOUR


def slot_of(at: Column, pause: int) -> Column:
    """Start of the slot that a time lies in."""
    return at - F.pmod(at, F.lit(pause))


def active_slots(events: DataFrame, keys: Sequence[str], pause: int) -> DataFrame:
    """(keys, slot, first, last) from events with a time ``at``."""
    return events.groupBy(*keys, slot_of(F.col("at"), pause).alias("slot")).agg(F.min("at").alias("first"), F.max("at").alias("last"))


def merged_slots(slots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One summary per key and slot from any number of them."""
    return slots.groupBy(*keys, "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def session_starts(slots: DataFrame, keys: Sequence[str], pause: int) -> DataFrame:
    """Add ``session_start`` to each slot: the first event after the latest pause longer than ``pause``."""
    in_order = Window.partitionBy(*keys).orderBy("slot")
    before = F.lag("last").over(in_order)
    begins = F.when(before.isNull() | (F.col("first") - before > pause), F.col("first"))
    return slots.withColumn("_begins", begins).withColumn("session_start", F.last("_begins", ignorenulls=True).over(in_order)).drop("_begins")


def silences(slots: DataFrame, keys: Sequence[str], pause: int, now: int | None) -> DataFrame:
    """(keys, silent_from, silent_until): every stretch longer than ``pause`` without an event.

    A key whose last event lies more than ``pause`` before ``now`` is still silent: silent_until is NULL.
    """
    in_order = Window.partitionBy(*keys).orderBy("slot")
    following = slots.withColumn("silent_until", F.lead("first").over(in_order))
    ends = F.coalesce("silent_until", F.lit(now).cast("bigint"))
    return following.where(ends - F.col("last") > pause).select(*keys, F.col("last").alias("silent_from"), "silent_until")
