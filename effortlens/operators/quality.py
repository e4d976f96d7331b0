"""Data-quality jobs: unreadable records, orphan notes, and the ingest quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortlens.config import SIZE_SECONDS
from effortlens.functions.timestamps import ISO_DATE, iso_date, utc_instant
from effortlens.operators.busy import with_issue
from effortlens.operators.commands import command_texts, load_defs, parse_commands
from effortlens.operators.entries import annotate_entries
from effortlens.operators.labels import add_project_dimensions, classify_labels
from effortlens.sources.exports import latest_version

REJECT_COLUMNS = ["source", "iid", "note_id", "line_no", "reason", "text"]


def rejected_records(issues: DataFrame, notes: DataFrame, defs: DataFrame) -> DataFrame:
    """Every record that cannot be read as it stands, with a reason.

    duration: a time entry whose duration has an error; date: a time entry whose
    stated date does not exist; value: a command whose value fails to read; label:
    a label with extra separators; size: a size outside the known classes.
    """
    on_issue = with_issue(notes, issues.select("iid"), "left_semi")
    a = annotate_entries(on_issue).filter("is_entry")
    reason = F.when(F.col("error").isNotNull(), F.lit("duration")) \
        .when(F.col("date_text").isNotNull() & F.col("spent_date").isNull(), F.lit("date"))
    entries = a.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        F.lit("note").alias("source"), "iid", "note_id", F.lit(1).alias("line_no"), "reason",
        F.col("body").alias("text"))

    builtin = load_defs(defs, ["kpi", "metadata"])
    bad = parse_commands(command_texts(issues, notes), builtin).filter(~F.col("ok"))
    values = bad.select(
        F.when(F.col("note_id").isNull(), F.lit("description")).otherwise(F.lit("note")).alias("source"),
        "iid", "note_id", "line_no", F.lit("value").alias("reason"), F.col("line").alias("text"))

    malformed = classify_labels(issues).filter(F.col("kind") == "malformed").select(
        F.lit("labels").alias("source"), "iid", F.lit(None).cast("bigint").alias("note_id"),
        F.col("pos").alias("line_no"), F.lit("label").alias("reason"), F.col("label").alias("text"))

    sizes = add_project_dimensions(issues.select("iid", "labels")).filter(
        F.col("size").isNotNull() & ~F.col("size").isin(*SIZE_SECONDS.keys())).select(
        F.lit("labels").alias("source"), "iid", F.lit(None).cast("bigint").alias("note_id"),
        F.lit(None).cast("int").alias("line_no"), F.lit("size").alias("reason"), F.col("size").alias("text"))

    return entries.unionByName(values).unionByName(malformed).unionByName(sizes) \
        .select(F.col("source"), F.col("iid"), F.col("note_id"), F.col("line_no").cast("int"),
                F.col("reason"), F.col("text"))


def orphan_notes(notes: DataFrame, raw_issues: DataFrame) -> DataFrame:
    """Current notes whose iid is on no issue row of any version."""
    return with_issue(notes, raw_issues.select("iid").distinct(), "left_anti") \
        .select("note_id", "iid", "created_at", "author", "body")


QUARANTINE_COLUMNS = ["source", "iid", "note_id", "updated_at", "reason"]


def _copies(raw: DataFrame) -> DataFrame:
    """Each exact copy after the first of a raw row (one output row per extra copy)."""
    counted = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return counted.select("*", F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_copy"))


def _note_prints(raw_notes: DataFrame) -> DataFrame:
    """Raw notes with one 64-bit fingerprint for all their texts, so that copies can be found
    without shuffling these. Nulls count, as a null differs from an empty text."""
    texts = [F.col(c) for c in ("author.username", "author.name", "body")]
    return raw_notes.select("note_id", "iid", "created_at", "updated_at", "system", F.xxhash64(
        F.col("author").isNull(), *(part for text in texts for part in (text.isNull(), text))).alias("_texts"))


def _superseded(raw: DataFrame, key: str) -> DataFrame:
    ts = utc_instant(F.col("updated_at"))
    latest = raw.groupBy(key).agg(F.max(ts).alias("_latest"))
    return raw.join(latest, key).filter(ts < F.col("_latest"))


def _row_faults(due_date: bool) -> F.Column:
    """What is wrong with a raw row by itself."""
    created, updated = utc_instant(F.col("created_at")), utc_instant(F.col("updated_at"))
    checks = [F.when(created.isNull() | updated.isNull(), F.lit("bad_timestamp")),
              F.when(updated < created, F.lit("updated_before_created"))]
    if due_date:
        due = F.col("due_date")
        checks.append(F.when(due.isNotNull() & iso_date(due).isNull(), F.lit("bad_due_date")))
    return F.array_compact(F.array(*checks))


def quarantine_issues(raw_issues: DataFrame) -> DataFrame:
    rowwise = raw_issues.select("iid", "updated_at", F.explode(_row_faults(due_date=True)).alias("reason"))
    dup = _copies(raw_issues).select("iid", "updated_at", F.lit("duplicate_row").alias("reason"))
    sup = _superseded(raw_issues, "iid").select("iid", "updated_at", F.lit("superseded").alias("reason"))
    return rowwise.unionByName(dup).unionByName(sup).select(
        F.lit("issues").alias("source"), "iid", F.lit(None).cast("bigint").alias("note_id"), "updated_at", "reason")


def _orphans(raw_notes: DataFrame, raw_issues: DataFrame) -> DataFrame:
    return with_issue(raw_notes, raw_issues.select("iid").distinct(), "left_anti")


def quarantine_notes(raw_notes: DataFrame, raw_issues: DataFrame) -> DataFrame:
    rowwise = raw_notes.select("iid", "note_id", "updated_at", F.explode(_row_faults(due_date=False)).alias("reason"))
    orphan = _orphans(raw_notes, raw_issues).select("iid", "note_id", "updated_at", F.lit("orphan_note").alias("reason"))
    dup = _copies(_note_prints(raw_notes)).select("iid", "note_id", "updated_at", F.lit("duplicate_row").alias("reason"))
    sup = _superseded(raw_notes, "note_id").select("iid", "note_id", "updated_at", F.lit("superseded").alias("reason"))
    return rowwise.unionByName(orphan).unionByName(dup).unionByName(sup).select(
        F.lit("notes").alias("source"), "iid", "note_id", "updated_at", "reason")


def ingest_quarantine(raw_issues: DataFrame, raw_notes: DataFrame) -> DataFrame:
    """One row per raw row and reason it must not be used as it stands."""
    return quarantine_issues(raw_issues).unionByName(quarantine_notes(raw_notes, raw_issues))


def clean_current(raw_issues: DataFrame, raw_notes: DataFrame, quarantine: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The latest version of every issue and note, unchanged, if nothing is wrong with it.

    A faulty latest version takes its key out; an older version never stands in for it.
    Notes of unknown issues are left out; they are taken from the `quarantine` table if given.
    """
    def latest(raw: DataFrame, key: str, due_date: bool) -> DataFrame:
        dated = raw.withColumn("_updated", utc_instant(F.col("updated_at")))
        return latest_version(dated, key, "_updated").drop("_updated").filter(F.size(_row_faults(due_date)) == 0)
    orphans = _orphans(raw_notes, raw_issues) if quarantine is None else quarantine.filter("reason = 'orphan_note'")
    # Matched by note_id, by which the latest versions are dealt already, so texts are shuffled once.
    unknown = orphans.groupBy("note_id").agg(F.collect_set("iid").alias("_unknown"))
    notes = latest(raw_notes, "note_id", False).filter("iid is not null").join(unknown, "note_id", "left") \
        .filter(~F.coalesce(F.array_contains("_unknown", F.col("iid")), F.lit(False)))
    return latest(raw_issues, "iid", True), notes.select(raw_notes.columns)
