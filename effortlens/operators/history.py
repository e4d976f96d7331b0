"""Label changes over time, from the tracker's notes, and the status stays they tell."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effortlens.functions.timestamps import local_midnight_utc, utc_instant
from effortlens.operators.busy import count_before, with_issue, with_previous
from effortlens.operators.labels import label_kind
from effortlens.sources.exports import assignee_names

_LIST = r"(?:~[0-9]{1,18} )++labels?"
LABEL_CHANGE = rf"\A(?:added {_LIST}(?: and removed {_LIST})?|removed {_LIST})\n?\z"


def with_label_changes(notes: DataFrame) -> DataFrame:
    """Add `changes`, an array of (action, label_id) in the order of the body; null where a
    note changes no labels. Row-local, so it can run before the latest versions are chosen."""
    def listed(part: F.Column) -> F.Column:
        action = F.when(part.startswith("added"), "added").otherwise("removed")
        return F.transform(F.regexp_extract_all(part, F.lit("~([0-9]+)"), F.lit(1)),
                           lambda x: F.struct(action.alias("action"), x.cast("bigint").alias("label_id")))
    is_change = F.col("system") & F.col("body").rlike(LABEL_CHANGE)
    return notes.withColumn("changes", F.when(is_change, F.flatten(F.transform(F.split("body", " and "), listed))))


def label_history(issues: DataFrame, notes: DataFrame, label_ids: DataFrame) -> DataFrame:
    """One row per label that a note adds or removes; the name is null for deleted labels.
    `notes` are current notes that went through `with_label_changes`."""
    changed = with_issue(notes.filter("changes is not null"), issues.select("iid"), "left_semi")
    rows = changed.select("note_id", "iid", F.col("created_at").alias("changed_at"), "author", F.posexplode("changes").alias("_at", "_change"))
    return rows.select("note_id", (F.col("_at") + 1).cast("int").alias("pos"), "iid", "changed_at", "author", "_change.*") \
        .join(label_ids, "label_id", "left") \
        .select("note_id", "pos", "iid", "changed_at", "author", "action", "label_id", "label_name")


def status_stays(history: DataFrame) -> DataFrame:
    """One row per status a project took on, with when it left it.

    A stay ends when any status is added or this one is removed, whichever comes first.
    Additions are numbered per issue; the next number ends a stay, and a removal belongs to
    the addition before it.
    """
    kind = label_kind(F.col("label_name"))
    changes = history.filter(kind["kind"] == "status").select(
        "iid", "note_id", "pos", "changed_at", kind["value"].alias("status"), (F.col("action") == "added").alias("is_added"))
    numbered = count_before(changes, "is_added", "changed_at", "note_id", "pos")
    added = numbered.filter("is_added")
    following = added.select("iid", (F.col("epoch") - 1).alias("epoch"), F.col("changed_at").alias("_next"))
    removed = numbered.filter("not is_added").groupBy("iid", (F.col("epoch") - 1).alias("epoch"), "status") \
        .agg(F.min("changed_at").alias("_removed"))
    ended = F.least("_next", "_removed")
    return added.join(following, ["iid", "epoch"], "left").join(removed, ["iid", "epoch", "status"], "left").select(
        "note_id", "pos", "iid", "status", F.col("changed_at").alias("started_at"), ended.alias("ended_at"),
        (F.timestamp_diff("MICROSECOND", F.col("changed_at"), ended) / 86400e6).alias("days"))


def label_versions(issues: DataFrame, history: DataFrame) -> DataFrame:
    """The times each project had a label, worked back from today's labels: iid, label_name,
    valid_from (null: from the start) and valid_to (null: still there).

    A removal tells that the label was there since the change before it, and a label of today
    has been there since its last change.
    """
    changed = history.filter("label_name is not null and changed_at is not null").select(
        "iid", "label_name", "changed_at", "note_id", "pos", (F.col("action") == "removed").alias("_on"))
    today = issues.select("iid", F.explode(F.array_distinct("labels")).alias("label_name")).filter("label_name is not null").withColumn("_on", F.lit(True))
    label = Window.partitionBy("iid", "label_name")
    order = [F.col("changed_at").asc_nulls_last(), "note_id", "pos"]
    spans = changed.unionByName(today, allowMissingColumns=True).withColumn("_from", F.lag("changed_at").over(label.orderBy(*order))) \
        .withColumnRenamed("changed_at", "_to").filter("_on and (_from is null or _to is null or _from < _to)")
    by_time = label.orderBy(F.col("_from").asc_nulls_first())
    first = F.coalesce(F.lag("_to").over(by_time) != F.col("_from"), F.lit(True))
    numbered = spans.withColumn("_first", first.cast("int")).withColumn("_span", F.sum("_first").over(by_time))
    bound = lambda pick, name: F.when(F.count(name) == F.count("*"), pick(name))
    return numbered.groupBy("iid", "label_name", "_span").agg(
        bound(F.min, "_from").alias("valid_from"), bound(F.max, "_to").alias("valid_to")).drop("_span")


def hours_by_status(ledger: DataFrame, versions: DataFrame) -> DataFrame:
    """Ledger hours per project and the status it had when the time was worked.

    `ledger` is the detailed ledger with spent_date and created_at. An issue's status labels,
    a few times each, travel with its entries, so a busy issue's entries stay spread.
    """
    kind = label_kind(F.col("label_name"))
    held = versions.withColumn("_k", kind).filter("_k.kind = 'status'").groupBy("iid").agg(
        F.collect_list(F.struct("valid_from", "valid_to", F.col("_k.value").alias("value"))).alias("_held"))
    at = F.coalesce(local_midnight_utc(F.col("spent_date")), F.col("created_at"))
    then = F.filter("_held", lambda s: (s["valid_from"].isNull() | (s["valid_from"] <= F.col("_at"))) & (s["valid_to"].isNull() | (s["valid_to"] > F.col("_at"))))
    values = F.array_sort(F.array_distinct(F.transform(then, lambda s: s["value"])))
    entries = with_issue(ledger.select("iid", "timespent_s", at.alias("_at")), held, "left")
    return entries.select("iid", "timespent_s", F.when(F.size(values) > 0, F.array_join(values, "+")).alias("status")) \
        .groupBy("iid", "status").agg(F.count("*").alias("n_entries"), (F.sum("timespent_s") / 3600).alias("hours"))


COMPARED = ["title", "state", "due_date", "description", "assignee", "time_estimate", "total_time_spent"]


def export_changes(raw_issues: DataFrame) -> DataFrame:
    """One row per field that differs between a version of an issue and the version before it.

    Texts are compared as given. Labels are compared as sets: the old value lists those that
    went, the new value those that came. Versions without a readable time of change are left
    out, and exact copies change nothing.
    """
    labels = F.array_sort(F.array_distinct(F.array_compact(F.coalesce("labels", F.array().cast("array<string>")))))
    versions = raw_issues.select(
        "iid", utc_instant(F.col("updated_at")).alias("updated_at"), "title", "state", "due_date", "description",
        assignee_names(), F.col("time_stats.time_estimate").cast("string").alias("time_estimate"),
        F.col("time_stats.total_time_spent").cast("string").alias("total_time_spent"), labels.alias("labels")).filter("updated_at is not null")

    def change(field: str, differs: F.Column, old: F.Column, new: F.Column) -> F.Column:
        return F.when(differs, F.struct(F.lit(field).alias("field"), old.alias("old_value"), new.alias("new_value")))

    def listed(these: F.Column) -> F.Column:
        return F.when(F.size(these) > 0, F.array_join(these, ","))

    now, before = F.col("now"), F.col("before")
    gone, come = F.array_except(before["labels"], now["labels"]), F.array_except(now["labels"], before["labels"])
    changes = [change(f, ~before[f].eqNullSafe(now[f]), before[f], now[f]) for f in COMPARED]
    changes.append(change("labels", before["labels"] != now["labels"], listed(gone), listed(come)))
    return with_previous(versions, "updated_at") \
        .select("now.iid", F.col("now.updated_at").alias("changed_at"), F.explode(F.array_compact(F.array(*changes))).alias("_c")) \
        .select("iid", "changed_at", "_c.*")
