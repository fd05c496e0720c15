"""Message volume over time: hours out of the ordinary, and days on which the volume changed for good.

Messages are counted by topic and hour or day first. What follows works on these counts, one small
group per topic: ten years are 3,650 days or 87,600 hours.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from heapq import heappop, heappush, heappushpop
from math import inf
from statistics import median

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.plans.messages import raw_messages

# Daily counts are split inside Python workers; see ``streamfold.functions.text``.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOUR_SECONDS, DAY_SECONDS = 3_600, 86_400


def counts_by_period(messages: DataFrame, seconds: int) -> DataFrame:
    """Messages per topic and ``period`` (number of periods since 1970, UTC), those without any included.

    Positions delivered twice count once.
    """
    period = F.floor(F.unix_micros("timestamp") / F.lit(seconds * 1_000_000)).alias("period")
    counted = (messages.select("topic", "partition", "offset", period).distinct()
               .groupBy("topic", "period").agg(F.count(F.lit(1)).alias("messages")))
    spans = counted.groupBy("topic").agg(F.explode(F.sequence(F.min("period"), F.max("period"))).alias("period"))
    return spans.join(counted, ["topic", "period"], "left").select(
        "topic", "period", F.coalesce("messages", F.lit(0)).alias("messages"))


def unusual_hours(messages: DataFrame, times_spread: float = 5) -> DataFrame:
    """Hours whose messages differ from the median of that topic, weekday and hour of day by more than
    ``times_spread`` times the median deviation (or 1, if that is less)."""
    hours = counts_by_period(messages, HOUR_SECONDS).withColumn("slot", F.pmod("period", F.lit(7 * 24)))
    usual = hours.groupBy("topic", "slot").agg(F.median("messages").alias("expected"))
    compared = hours.join(usual, ["topic", "slot"]).withColumn("off", F.abs(F.col("messages") - F.col("expected")))
    spreads = compared.groupBy("topic", "slot").agg(F.median("off").alias("spread"))
    return (compared.join(spreads, ["topic", "slot"])
            .where(F.col("off") > times_spread * F.greatest("spread", F.lit(1.0)))
            .select("topic", F.timestamp_seconds(F.col("period") * HOUR_SECONDS).alias("hour"), "messages",
                    "expected", "spread"))


class RunningMedian:
    """Median of numbers added one by one, and their total distance from it."""

    def __init__(self):
        self.low: list[float] = []  # the lower half, negated, the largest first
        self.high: list[float] = []
        self.low_sum = self.high_sum = 0.0

    def add(self, number: float) -> None:
        moved = -heappushpop(self.low, -number)
        heappush(self.high, moved)
        self.low_sum += number - moved
        self.high_sum += moved
        if len(self.high) > len(self.low):
            moved = heappop(self.high)
            heappush(self.low, -moved)
            self.low_sum += moved
            self.high_sum -= moved

    @property
    def value(self) -> float:
        return -self.low[0] if len(self.low) > len(self.high) else (self.high[0] - self.low[0]) / 2

    @property
    def distance(self) -> float:
        """An even number of values has as many above the median as below, so it cancels out."""
        extra = self.value if len(self.low) > len(self.high) else 0
        return self.high_sum - self.low_sum + extra


def steady_periods(counts: Sequence[float], least_days: int = 7, weight: float = 14) -> list[tuple[int, int, float]]:
    """First day, last day and median of the periods that split the counts at the least total cost.

    A day costs its distance from its period's median, and a period ``weight`` times the typical
    deviation of all counts (at least 1). Of equally cheap splits the one with fewer periods wins,
    then the one whose next period starts earlier.
    """
    days = len(counts)
    usual = median(counts)
    price = weight * max(1.0, median(abs(count - usual) for count in counts))
    # For each first day: cost and number of periods to the end, where the next begins, and the median.
    best = [(inf, 0, 0, 0.0)] * days + [(0.0, 0, days, 0.0)]
    for first in range(days - 1, -1, -1):
        period = RunningMedian()
        for after in range(first + 1, days + 1):
            period.add(counts[after - 1])
            if after - first >= least_days or after - first == days:
                cost, number, *_ = best[after]
                best[first] = min(best[first], (price + period.distance + cost, number + 1, after, period.value))
    periods, first = [], 0
    while first < days:
        _, _, after, typical = best[first]
        periods.append((first, after - 1, typical))
        first = after
    return periods


def volume_shifts(messages: DataFrame) -> DataFrame:
    """Periods of steady daily volume of each topic, with the typical number of messages and its change."""
    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("period")
        found = pd.DataFrame(steady_periods(days["messages"].tolist()), columns=["first", "last", "typical_messages"])
        start = int(days["period"].iloc[0])
        typical = found["typical_messages"].astype(float)
        return pd.DataFrame({"topic": days["topic"].iloc[0], "first": found["first"] + start,
                             "last": found["last"] + start, "typical_messages": typical, "change": typical.diff()})

    found = (counts_by_period(messages, DAY_SECONDS).groupBy("topic")
             .applyInPandas(split, "topic string, first int, last int, typical_messages double, change double"))
    date = F.date_from_unix_date
    return found.select("topic", date("first").alias("first_day"), date("last").alias("last_day"), "typical_messages",
                        F.nanvl("change", F.lit(None).cast("double")).alias("change"))


# Queries over a folder of tables ------------------------------------------------------------

def unusual_message_hours_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with far more or fewer messages than usual for that hour of the week."""
    return unusual_hours(raw_messages(spark, tables_dir))


def message_volume_shifts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a topic's message volume changed for good."""
    return volume_shifts(raw_messages(spark, tables_dir))
