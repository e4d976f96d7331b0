"""Silences of projects: stretches without any activity, and alerts for open projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IDLE_DAYS = 180


def silences(issues: DataFrame, notes: DataFrame, days: int = IDLE_DAYS) -> DataFrame:
    """(iid, silent_since, alert_at, resumed_at, has_notes): activities that no other of their
    issue follows within `days`. Activities are an issue's creation and its current notes. Notes
    of missing issues count too, so the latest silence begins at the latest activity of all.

    Only a day's last activity can begin a silence and only a day's first can end one, so a
    busy issue comes down to two instants a day before its days are put in order.
    """
    written = notes.select("iid", "created_at", F.lit(True).alias("_note"))
    daily = written.unionByName(issues.select("iid", "created_at", F.lit(False).alias("_note"))).filter("created_at is not null") \
        .groupBy("iid", F.to_date("created_at").alias("_day")) \
        .agg(F.min("created_at").alias("_first"), F.max("created_at").alias("silent_since"), F.max("_note").alias("_note"))
    whole = Window.partitionBy("iid")
    following = F.lead("_first").over(whole.orderBy("_day"))
    return daily.select("iid", "silent_since", (F.col("silent_since") + F.expr(f"interval {days} days")).alias("alert_at"), following.alias("resumed_at"),
                        F.max("_note").over(whole).alias("has_notes")) \
        .filter("resumed_at is null or resumed_at > alert_at")


def idle_alerts(silent: DataFrame, issues: DataFrame, now: str | None) -> DataFrame:
    """The silences whose alert is due before the instant `now` and found the project open."""
    return silent.filter(F.col("alert_at") < F.lit(now).cast("timestamp_ntz")).join(issues.select("iid", "closed_at"), "iid") \
        .filter("closed_at is null or closed_at > alert_at").select("iid", "silent_since", "alert_at", "resumed_at")
