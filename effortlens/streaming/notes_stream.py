"""Notes read as a stream, keeping per-issue stores current.

Each micro-batch is typed, upserted into a stored current-notes table (latest
edit per note, exact copies collapse), and every issue it touches is recomputed
from that issue's current notes: a reset arriving after the entries it cancels,
an edited note and a late note all land correctly, and no watermark drops rows,
because the state is the stored table rather than a time-bounded window.

The stream's checkpoint records progress; the batch log makes a replayed
micro-batch a no-op once applied. The derived store is updated in place by iid.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effortlens.config import LOCAL_TZ
from pyspark.sql import types as T

from effortlens.functions.timestamps import year_month
from effortlens.operators.activity import activity_log
from effortlens.operators.commands import (command_texts, kpi_facts_from_texts, load_defs,
                                           note_kpis, with_command_bodies)
from effortlens.operators.entries import annotate_entries, with_entry_texts
from effortlens.operators.idle import idle_alerts, silences
from effortlens.operators.labels import add_project_dimensions, billing_funding_column
from effortlens.operators.ledger import time_ledger
from effortlens.plans.refresh import IssueRefresh
from effortlens.sources.exports import NOTES, RAW_NOTES, type_notes
from effortlens.workspace import is_file

KPI_FACTS_SCHEMA = T.StructType([
    T.StructField("iid", T.LongType()), T.StructField("note_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("kpi_name", T.StringType()),
    T.StructField("kpi_value", T.LongType()), T.StructField("time_kpi", T.TimestampNTZType()),
])


def read_notes_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Typed notes from Parquet files appearing under `path`, in file order.

    All waiting files form one micro-batch unless `files_per_trigger` limits them: every
    batch redoes the issues it touches, and most files touch most of the active ones.

    A single file is read through a one-file glob, since a file stream source
    watches a folder or a pattern.
    """
    if is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(RAW_NOTES)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return type_notes(reader.parquet(path))


def run_notes_stream(spark: SparkSession, notes_path: str, issues: DataFrame, state_dir: str,
                     derive: Callable[[DataFrame, DataFrame], DataFrame],
                     prepare: Callable[[DataFrame], DataFrame] = with_entry_texts) -> DataFrame:
    """Consume all available note files, then return the derived store.

    Runs with an available-now trigger; calling it again with the same `state_dir`
    resumes from the checkpoint and processes only new files.
    """
    refresh = IssueRefresh(spark, f"{state_dir}/state", issues, derive, prepare)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        refresh.apply(batch, f"micro-{batch_id}")

    query = read_notes_stream(spark, notes_path).writeStream \
        .foreachBatch(per_batch) \
        .option("checkpointLocation", f"{state_dir}/checkpoint") \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    out = refresh.result()
    if out is None:
        out = derive(spark.createDataFrame([], NOTES), issues)
    return out


def ledger_rows(tz: str = LOCAL_TZ) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Ledger rows of the touched issues."""
    return lambda notes, issues: time_ledger(notes, issues, tz)


def unit_month_rows(tz: str = LOCAL_TZ) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Per-issue partial sums (iid, unit, yearmonth, seconds) of the ledger."""
    def derive(notes: DataFrame, issues: DataFrame) -> DataFrame:
        led = time_ledger(notes, issues, tz)
        dims = add_project_dimensions(issues.select("iid", "labels")).select("iid", "unit")
        return led.join(dims, "iid", "left").groupBy("iid", "unit", "yearmonth") \
            .agg(F.sum("timespent_s").alias("seconds"))
    return derive


def unit_month_final(partials: DataFrame) -> DataFrame:
    return partials.groupBy("unit", "yearmonth").agg((F.sum("seconds") / 3600.0).alias("hours"))


def daily_funding_rows() -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Per-issue partial seconds (iid, author, date, funding, seconds); resets ignored."""
    def derive(notes: DataFrame, issues: DataFrame) -> DataFrame:
        e = annotate_entries(notes).filter("valid")
        day = F.coalesce(F.col("spent_date"), F.to_date("created_at"))
        funded = e.select("iid", "author", day.alias("date"), "seconds") \
            .join(issues.select("iid", billing_funding_column()), "iid", "inner")
        return funded.groupBy("iid", "author", "date", "funding").agg(F.sum("seconds").alias("seconds"))
    return derive


def daily_funding_final(partials: DataFrame) -> DataFrame:
    return partials.groupBy("author", "date", "funding") \
        .agg((F.sum("seconds") / 3600.0).alias("hours")) \
        .select("author", year_month(F.col("date")).alias("month"), "date", "funding", "hours")


def kpi_texts(defs: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Prepares notes for `kpi_rows` and `activity_rows`: only bodies that hold a KPI are kept."""
    kpi_defs = load_defs(defs, ["kpi"])
    return lambda notes: with_command_bodies(with_entry_texts(notes), kpi_defs)


def kpi_rows(defs: DataFrame, tz: str = LOCAL_TZ) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """KPI facts of the touched issues' notes (descriptions are not streamed)."""
    kpi_defs = load_defs(defs, ["kpi"])

    def derive(notes: DataFrame, issues: DataFrame) -> DataFrame:
        texts = command_texts(issues, notes, tz).filter(F.col("note_id").isNotNull())
        return kpi_facts_from_texts(texts, kpi_defs)
    return derive


def activity_rows(defs: DataFrame, tz: str = LOCAL_TZ) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Activity-log rows (header and notes) of the touched issues."""
    kpi_defs = load_defs(defs, ["kpi"])

    def derive(notes: DataFrame, issues: DataFrame) -> DataFrame:
        touched = issues.join(notes.select("iid").distinct(), "iid", "left_semi")
        texts = command_texts(touched, notes, tz).filter(F.col("note_id").isNotNull())
        return activity_log(touched, notes, note_kpis(kpi_facts_from_texts(texts, kpi_defs)), tz)
    return derive


def activity_final(store: DataFrame, issues: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Stored rows plus header rows of issues that no streamed note has touched."""
    spark = store.sparkSession
    untouched = issues.join(store.select("iid").distinct(), "iid", "left_anti")
    no_notes = spark.createDataFrame([], NOTES)
    headers = activity_log(untouched, no_notes, note_kpis(spark.createDataFrame([], KPI_FACTS_SCHEMA)), tz)
    return store.unionByName(headers)


def idle_project_alerts(spark: SparkSession, notes_path: str, issues: DataFrame, state_dir: str) -> DataFrame:
    """Read the new notes and return the alerts for open projects that fell silent.

    The silences of touched projects are stored; a late note within one replaces it, which
    withdraws its alert. Alerts come due by the latest activity on any project, so a silent
    project needs no note of its own.
    """
    def derive(notes: DataFrame, known: DataFrame) -> DataFrame:
        return silences(known, notes).filter("has_notes").drop("has_notes")

    stored = run_notes_stream(spark, notes_path, issues, state_dir, derive)
    untouched = silences(issues.join(stored.select("iid").distinct(), "iid", "left_anti"), spark.createDataFrame([], NOTES))
    silent = stored.unionByName(untouched.drop("has_notes"))
    latest = silent.agg(F.max("silent_since").cast("string")).first()[0]
    return idle_alerts(silent, issues, latest)
