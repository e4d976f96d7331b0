"""Joins and counts that spread one busy issue over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_issue(rows: DataFrame, per_issue: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows to a table with one row per issue.

    The second key adds nothing to the match. It makes Spark deal both sides anew for this
    join, and only then can adaptive execution split the rows of a busy issue; a side that
    is already dealt by iid would keep them in one task.
    """
    again = F.xxhash64("iid")
    return rows.withColumn("_deal", again).join(per_issue.withColumn("_deal", again), ["iid", "_deal"], how).drop("_deal")


def count_before(events: DataFrame, flag: str, *order: str) -> DataFrame:
    """Add `epoch`: how many earlier rows of the issue have the boolean `flag`.

    `order` starts with a time. Rows are counted within the issue's hours, and a running
    sum over the hours adds what came before, so no task sorts a whole issue.
    """
    flagged = F.col(flag).cast("long")
    events = events.withColumn("_hour", F.date_trunc("hour", order[0]))
    within = Window.partitionBy("iid", "_hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("iid").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("iid", "_hour").agg(F.sum(flagged).alias("_n")).select(
        "iid", "_hour", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return events.withColumn("_in_hour", F.coalesce(F.sum(flagged).over(within), F.lit(0))) \
        .join(hours, ["iid", "_hour"]) \
        .withColumn("epoch", F.col("_before") + F.col("_in_hour")).drop("_before", "_in_hour", "_hour")


def with_previous(versions: DataFrame, time: str) -> DataFrame:
    """(now, before): every version of an issue and the one before it by `time`, as structs.

    Versions are compared within the issue's months, and a month's first version with the last
    one of an earlier month. First versions are left out.
    """
    rows = versions.select("iid", F.date_trunc("month", time).alias("_month"), F.col(time).alias("_at"), F.struct(*versions.columns).alias("now"))
    last = rows.groupBy("iid", "_month").agg(F.max_by("now", "_at").alias("_last")) \
        .withColumn("_earlier", F.lag("_last").over(Window.partitionBy("iid").orderBy("_month"))).drop("_last")
    within = Window.partitionBy("iid", "_month").orderBy("_at")
    return rows.withColumn("_here", F.lag("now").over(within)).join(last, ["iid", "_month"]) \
        .select("now", F.coalesce("_here", "_earlier").alias("before")).filter("before is not null")
