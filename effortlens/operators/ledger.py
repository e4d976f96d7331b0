"""The reset-aware time ledger.

A note whose body is exactly 'removed time spent' cancels every earlier time entry
of its issue (earlier in creation order, ties broken by note_id), whoever wrote it.

One long-running issue can hold a large share of all notes, so nothing here sorts an
issue's notes in one task: cancellation compares each entry with the issue's last
reset (a per-issue aggregate joined back on iid), and `reset_impact` counts resets
in hours before taking a running sum over each issue's hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortlens.config import LOCAL_TZ
from effortlens.functions.timestamps import to_local, year_month
from effortlens.operators.busy import count_before, with_issue
from effortlens.operators.entries import annotate_entries


def _order_key(prefix: str = "") -> F.Column:
    return F.struct(F.col(prefix + "created_at").alias("created_at"), F.col(prefix + "note_id").alias("note_id"))


def last_resets(notes: DataFrame) -> DataFrame:
    """Per issue with a reset: the (created_at, note_id) key of its last reset."""
    return annotate_entries(notes).filter("is_reset").groupBy("iid").agg(F.max(_order_key()).alias("last_reset"))


def _cancelled() -> F.Column:
    return F.coalesce(_order_key() < F.col("last_reset"), F.lit(False))


def apply_resets(notes: DataFrame, mode: str | None = None) -> DataFrame:
    """Valid time entries with `cancelled` = a later reset exists on the same issue.

    mode None keeps every entry with its flag; 'drop' removes cancelled entries (the
    project-table view); 'zero' keeps them with 0 seconds (the activity-log view).
    """
    entries = annotate_entries(notes).filter("valid")
    flagged = with_issue(entries, last_resets(notes), "left") \
        .select("note_id", "iid", "created_at", "seconds", _cancelled().alias("cancelled"))
    if mode == "drop":
        return flagged.filter(~F.col("cancelled"))
    if mode == "zero":
        return flagged.withColumn("seconds", F.when(F.col("cancelled"), F.lit(0).cast("bigint"))
                                  .otherwise(F.col("seconds")))
    if mode is not None:
        raise ValueError(f"unknown mode {mode!r}; use 'drop' or 'zero'")
    return flagged


def ledger_detail(notes: DataFrame, issues: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Surviving entries of current issues with stated date and creation time kept."""
    per_issue = issues.select("iid").join(last_resets(notes), "iid", "left")
    kept = with_issue(annotate_entries(notes).filter("valid"), per_issue).filter(~_cancelled())
    spentat = F.coalesce(F.col("spent_date").cast("timestamp_ntz"), to_local(F.col("created_at"), tz))
    return kept.select(
        "note_id", "iid", spentat.alias("time_spentat"), F.col("author").alias("spender"),
        year_month(spentat).alias("yearmonth"), F.col("seconds").alias("timespent_s"),
        "spent_date", "created_at", "username")


LEDGER_COLUMNS = ["note_id", "iid", "time_spentat", "spender", "yearmonth", "timespent_s"]


def time_ledger(notes: DataFrame, issues: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Signed, reset-aware time entries with spender, local time and year-month."""
    return ledger_detail(notes, issues, tz).select(*LEDGER_COLUMNS)


def late_time_entries(notes: DataFrame, issues: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Ledger entries dated in a month before the local month they were written in."""
    d = ledger_detail(notes, issues, tz).filter(F.col("spent_date").isNotNull())
    created_local = to_local(F.col("created_at"), tz)
    return d.filter(year_month(F.col("spent_date")) < year_month(created_local)).select(
        "note_id", "iid", "spender", "spent_date", created_local.alias("created_local"),
        F.datediff(created_local.cast("date"), F.col("spent_date")).cast("int").alias("lag_days"),
        "timespent_s")


def reset_epochs(notes: DataFrame, issues: DataFrame) -> DataFrame:
    """Valid entries and resets of current issues with `epoch` = resets before the row."""
    events = annotate_entries(notes).filter(F.col("valid") | F.col("is_reset")).select(
        "iid", "note_id", "created_at", "author", "seconds", "spent_date", "is_reset")
    return count_before(with_issue(events, issues.select("iid"), "left_semi"), "is_reset", "created_at", "note_id")


def reset_impact(notes: DataFrame, issues: DataFrame) -> DataFrame:
    """What each reset wiped out: entries after the previous reset and before itself."""
    ev = reset_epochs(notes, issues)
    resets = ev.filter("is_reset").select(
        "note_id", "iid", "author", "created_at", (F.col("epoch") + 1).alias("ordinal"))
    wiped = ev.filter(~F.col("is_reset")).groupBy("iid", (F.col("epoch") + 1).alias("ordinal")) \
        .agg(F.count(F.lit(1)).alias("cancelled_entries"), F.sum("seconds").alias("cancelled_s"))
    return resets.join(wiped, ["iid", "ordinal"], "left").select(
        "note_id", "iid", "author", "created_at",
        F.coalesce("cancelled_entries", F.lit(0)).cast("bigint").alias("cancelled_entries"),
        F.coalesce("cancelled_s", F.lit(0)).cast("bigint").alias("cancelled_s"))


def month_close(notes: DataFrame, issues: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Seconds per project and work month in the month they are booked, once and for all.

    An entry is booked in its work month, or in the month it was written if that is later.
    The reset that cancels it books the opposite amount in the reset's month, so months
    that are closed never change.
    """
    events = reset_epochs(notes, issues)
    written = year_month(to_local(F.col("created_at"), tz))
    resets = events.filter("is_reset").select("iid", (F.col("epoch") + 1).alias("epoch"), written.alias("reset_month")) \
        .withColumnsRenamed({"iid": "of", "epoch": "of_epoch"})
    # Summed first, so that a busy issue is a few rows in the join.
    entries = events.filter(~F.col("is_reset")).groupBy(
        "iid", (F.col("epoch") + 1).alias("epoch"), written.alias("written"),
        F.coalesce(year_month(F.col("spent_date")), written).alias("work_month")).agg(F.sum("seconds").alias("s"))
    booked = entries.join(resets, (F.col("iid") == F.col("of")) & (F.col("epoch") == F.col("of_epoch")), "left")
    posting = lambda month, amount: F.struct(F.greatest("work_month", month).alias("posting_month"), amount.alias("s"))
    both = F.array(posting("written", F.col("s")), F.when(F.col("reset_month").isNotNull(), posting("reset_month", -F.col("s"))))
    return booked.select("iid", "work_month", F.inline(F.array_compact(both))) \
        .groupBy("iid", "work_month", "posting_month").agg(F.sum("s").cast("bigint").alias("posted_s")) \
        .withColumn("is_correction", F.col("posting_month") > F.col("work_month"))
