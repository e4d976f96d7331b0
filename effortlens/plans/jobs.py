"""Runnable jobs over an export folder (issues, notes, command_defs, staff,
label_catalog as Parquet). Each takes (spark, data_dir) and returns a DataFrame;
jobs that store results write them under a fresh folder of the checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effortlens.config import KPI_NAMES, LOCAL_TZ
from effortlens.functions.timestamps import to_local
from effortlens.operators import (activity, commands, entries, erasure, forecast, history, insights, labels, ledger, model,
                                  people, planning, projects, quality, related, reports, sharing, timesheet, wide)
from effortlens.operators.busy import with_issue
from effortlens.sources import activity_csv, snapshot
from effortlens.sources.exports import (RAW_ISSUES, RAW_NOTES, Exports, current_notes, scan,
                                        table_path)
from effortlens.workspace import checkpoint_root, run_dir

REPORT_YEAR = 2024


# Sources ---------------------------------------------------------------------------

def run_read_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return Exports(spark, data_dir).raw_issues


def run_read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Exports(spark, data_dir).raw_notes


# Text extraction ---------------------------------------------------------------------

def run_extract_time_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries.extract_time_entries(Exports(spark, data_dir).notes)


def run_normalize_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries.duration_table(Exports(spark, data_dir).notes)


def run_extract_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return commands.extract_commands(x.issues, x.notes, x.command_defs)


def _command_notes(x: Exports, family: str) -> DataFrame:
    defs = commands.load_defs(x.command_defs, [family])
    return x.notes_after(lambda notes: commands.with_command_bodies(notes, defs))


def _kpi_facts(x: Exports, dated: bool = False) -> DataFrame:
    return commands.kpi_facts(x.issues, _command_notes(x, "kpi"), x.command_defs, dated=dated)


def _metadata_facts(x: Exports, dated: bool = False) -> DataFrame:
    return commands.metadata_facts(x.issues, _command_notes(x, "metadata"), x.command_defs, dated=dated)


def run_kpi_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kpi_facts(Exports(spark, data_dir))


def run_metadata_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metadata_facts(Exports(spark, data_dir))


def run_note_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return commands.note_kpis(_kpi_facts(Exports(spark, data_dir)))


def run_near_miss_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return commands.near_miss_commands(x.issues, x.notes, x.command_defs)


def run_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return quality.rejected_records(x.issues, x.notes, x.command_defs)


def run_effort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return insights.effort_summary(ledger.time_ledger(x.notes, x.issues), x.issues)


# Labels ------------------------------------------------------------------------------

def run_classify_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.classify_labels(Exports(spark, data_dir).issues)


def run_project_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.project_dimensions(Exports(spark, data_dir).issues)


def run_activity_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.activity_dimensions(Exports(spark, data_dir).issues)


def run_billing_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.billing_funding(Exports(spark, data_dir).issues)


def run_project_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.project_tasks(Exports(spark, data_dir).issues)


def run_other_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.other_labels(Exports(spark, data_dir).issues)


def run_uncatalogued_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return insights.uncatalogued_labels(x.issues, x.label_catalog)


# Ledger ------------------------------------------------------------------------------

def run_effective_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries.effective_times(Exports(spark, data_dir).notes)


def run_apply_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.apply_resets(Exports(spark, data_dir).notes)


def run_time_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return ledger.time_ledger(x.notes, x.issues)


def run_reset_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return ledger.reset_impact(x.notes, x.issues)


def run_late_time_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return ledger.late_time_entries(x.notes, x.issues)


def run_orphan_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return quality.orphan_notes(x.notes, x.raw_issues)


def run_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table and the clean current rows; return the quarantine."""
    raw_i = scan(spark, table_path(data_dir, "issues"), RAW_ISSUES)
    raw_n = scan(spark, table_path(data_dir, "notes"), RAW_NOTES)
    q = quality.ingest_quarantine(raw_i, raw_n)
    out = run_dir(spark, "ingest_quarantine")
    q.write.mode("overwrite").parquet(f"{out}/quarantine")
    issues, notes = quality.clean_current(raw_i, raw_n, spark.read.parquet(f"{out}/quarantine"))
    issues.write.mode("overwrite").parquet(f"{out}/clean_issues")
    notes.write.mode("overwrite").parquet(f"{out}/clean_notes")
    return spark.read.parquet(f"{out}/quarantine")


# Activity log and reports ------------------------------------------------------------

def activity_rows(x: Exports) -> DataFrame:
    return activity.activity_log(x.issues, x.notes, commands.note_kpis(_kpi_facts(x)))


def _time_log(x: Exports) -> DataFrame:
    """The activity log without KPIs, for reports on time."""
    return activity.activity_log(x.issues, x.notes)


def run_activity_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the activity log as CSV and return it as read back."""
    out = run_dir(spark, "activity_log")
    activity_csv.write_activity_csv(activity_rows(Exports(spark, data_dir)), f"{out}/activity.csv")
    return activity_csv.read_activity_csv(spark, f"{out}/activity.csv", one_layout=True)


def run_activity_report(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Write the activity log, read it back and write every report over it, or over one year."""
    out = run_dir(spark, "activity_report")
    activity_csv.write_activity_csv(activity_rows(Exports(spark, data_dir)), f"{out}/activity.csv")
    log = activity_csv.read_activity_csv(spark, f"{out}/activity.csv", one_layout=True)
    if year is not None:
        log = reports.filter_year(log, year)
    _write_reports(log, out)
    return reports.time_per_unit(log)


def _write_reports(log: DataFrame, out: str, *by: str) -> None:
    savings = reports.projects_with_savings(log, *by)
    cumulative = reports.cumulative_spent_saved(savings, *by)
    for name, table in {
        "time_per_unit_month": reports.time_per_unit_month(log, *by),
        "author_unit_share": reports.author_unit_share(log, *by),
        "projects_with_savings": savings,
        "cumulative_spent_saved": cumulative,
        "spent_saved_series": reports.spent_saved_series(cumulative, *by),
    }.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")


def run_yearly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every report for each calendar year; returns the time per year and unit."""
    out = run_dir(spark, "yearly_reports")
    year = F.year(to_local(F.col("time"), LOCAL_TZ)).alias("year")
    activity_rows(Exports(spark, data_dir)).select("*", year).write.parquet(f"{out}/log")
    log = spark.read.parquet(f"{out}/log")
    _write_reports(log, out, "year")
    return reports.time_per_unit(log, "year")


def import_activity_csv(spark: SparkSession, csv: str, out: str) -> DataFrame:
    """Store activity CSV files of any layout where reports can read them."""
    activity_csv.read_activity_csv(spark, csv).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).drop("note_id")


def run_filter_year(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    return reports.filter_year(activity_rows(Exports(spark, data_dir)), year)


def run_time_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.time_per_unit(_time_log(Exports(spark, data_dir)))


def run_time_per_unit_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.time_per_unit_month(_time_log(Exports(spark, data_dir)))


def run_author_unit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.author_unit_share(_time_log(Exports(spark, data_dir)))


def run_projects_with_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.projects_with_savings(activity_rows(Exports(spark, data_dir)))


def run_cumulative_spent_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cumulative_spent_saved(reports.projects_with_savings(activity_rows(Exports(spark, data_dir))))


def run_spent_saved_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spent_saved_series(run_cumulative_spent_saved(spark, data_dir))


# Project table and wide table ----------------------------------------------------------

def run_representative_year(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return projects.representative_year(x.issues, x.notes)


def run_infer_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return projects.infer_duration_table(Exports(spark, data_dir).issues)


def run_pivot_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return wide.pivot_metadata(_metadata_facts(x, dated=True))


def run_pivot_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.pivot_kpis(_kpi_facts(Exports(spark, data_dir)))


def run_timesaved_multiplier(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return wide.timesaved_multiplier(x.issues, wide.pivot_kpis(_kpi_facts(x)))


def run_task_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.task_lists(labels.project_tasks(Exports(spark, data_dir).issues))


def run_pivot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.pivot_labels(labels.other_labels(Exports(spark, data_dir).issues))


def run_pivot_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide.pivot_tasks(labels.project_tasks(Exports(spark, data_dir).issues))


def build_project_tables(x: Exports, out: str) -> dict[str, str]:
    """The v2 build: write the project table and its five fact tables."""
    paths = {name: f"{out}/{name}" for name in
             ["projects", "ledger", "tasks", "kpis", "metadata", "other_labels"]}
    tables = {
        "projects": projects.project_table(x.issues, x.notes),
        "ledger": ledger.time_ledger(x.notes, x.issues),
        "tasks": labels.project_tasks(x.issues),
        "kpis": _kpi_facts(x),
        "metadata": _metadata_facts(x, dated=True),
        "other_labels": labels.other_labels(x.issues),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def run_project_tables_build(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "project_tables")
    paths = build_project_tables(Exports(spark, data_dir).materialize(out), out)
    return spark.read.parquet(paths["projects"])


WIDE_COLUMNS = [*projects.PROJECT_COLUMNS, "contact", "supervisor", "summary", *KPI_NAMES,
                "timesaved_s", "timesaved_multiplier", "tasks"]


def build_wide_table(spark: SparkSession, paths: dict[str, str], out: str) -> str:
    """The v2 combine over stored project tables: write the wide table, one-hot columns included."""
    p = spark.read.parquet(paths["projects"])
    md = wide.pivot_metadata(spark.read.parquet(paths["metadata"]))
    kp = wide.pivot_kpis(spark.read.parquet(paths["kpis"]))
    tasks = spark.read.parquet(paths["tasks"])
    other = spark.read.parquet(paths["other_labels"])
    w = wide.wide_projects(p, metadata=md, kpi_sums=kp, tasks=tasks,
                           label_hot=wide.pivot_labels(other), task_hot=wide.pivot_tasks(tasks))
    w = w.toDF(*wide.unique_names([wide.safe_column_name(c) for c in w.columns]))
    w.write.mode("overwrite").parquet(f"{out}/wide_projects")
    return f"{out}/wide_projects"


def run_wide_project_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "wide_projects")
    paths = build_project_tables(Exports(spark, data_dir).materialize(out), out)
    return spark.read.parquet(build_wide_table(spark, paths, out)).select(*WIDE_COLUMNS)


# Timesheets ----------------------------------------------------------------------------

def run_daily_funding_hours(spark: SparkSession, data_dir: str, name: str | None = None,
                            year: int | None = None, month: int | None = None) -> DataFrame:
    x = Exports(spark, data_dir)
    return timesheet.daily_funding_hours(x.issues, x.notes, name=name, year=year, month=month)


def run_active_funding_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return timesheet.active_funding_types(run_daily_funding_hours(spark, data_dir))


def run_timesheet_run(spark: SparkSession, data_dir: str, name: str | None = None,
                      year: int | None = None, month: int | None = None) -> DataFrame:
    """Write one timesheet per person and month and return all; optionally for one person,
    year or month only."""
    out = run_dir(spark, "timesheets")
    daily = run_daily_funding_hours(spark, data_dir, name, year, month)
    timesheet.write_timesheets(timesheet.monthly_timesheet(daily), f"{out}/timesheets")
    return timesheet.read_timesheets(spark, f"{out}/timesheets")


def run_timesheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return timesheet.timesheet_audit(x.issues, x.notes, x.staff)


def run_timesheet_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return timesheet.timesheet_corrections(x.issues, x.notes, _label_versions(x))


def run_staff_timesheet_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return insights.staff_timesheet_gaps(x.staff, x.notes, timesheet.daily_funding_hours(x.issues, x.notes))


# Ledger analyses -----------------------------------------------------------------------

def _ledger(x: Exports) -> DataFrame:
    return ledger.time_ledger(x.notes, x.issues)


def run_stale_open_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return insights.stale_open_projects(x.issues, x.notes)


def run_top_contributors_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return insights.top_contributors_per_unit(_ledger(x), x.issues)


def run_effort_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return insights.effort_rollup(_ledger(x), x.issues)


def run_contact_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.contact_directory(_metadata_facts(Exports(spark, data_dir)))


def run_project_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    notes_on_issue = with_issue(x.notes, x.issues.select("iid"), "left_semi")
    return insights.project_activity_span(x.issues, notes_on_issue, _ledger(x))


def run_unit_year_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return insights.unit_year_savings(x.issues, projects.representative_year(x.issues, x.notes),
                                      wide.pivot_kpis(_kpi_facts(x)))


def run_unit_year_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return insights.unit_year_kpis(x.issues, projects.representative_year(x.issues, x.notes),
                                   wide.pivot_kpis(_kpi_facts(x)))


def run_approx_active_people(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return insights.approx_active_people(_ledger(x), x.issues)


def run_approx_effort_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return insights.approx_effort_quantiles(_ledger(x), x.issues)


def run_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return insights.ledger_reconciliation(x.issues, _ledger(x))


def run_estimate_overrun(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return insights.estimate_overrun(x.issues, _ledger(x))


def run_person_month_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.person_month_hours(_ledger(Exports(spark, data_dir)))


def run_funding_month_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return insights.funding_month_hours(_ledger(x), x.issues)


def run_unit_month_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return insights.unit_month_hours(_ledger(x), x.issues)


def run_kpi_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return insights.kpi_by_author(_kpi_facts(x), x.notes)


def run_assignee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return insights.assignee_workload(x.issues, _ledger(x))


def run_monthly_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.monthly_savings(_kpi_facts(Exports(spark, data_dir)))


def run_effort_model(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    checkpoint_root(spark)
    # Training reads the features several times; a reliable checkpoint computes them once.
    feats = model.effort_features(x.issues, x.notes, _ledger(x)).checkpoint(eager=True)
    return model.effort_model(feats)


# Planning, history and sharing -----------------------------------------------------------

def run_backlog_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.backlog_by_month(Exports(spark, data_dir).issues)


def run_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return planning.estimate_accuracy(x.issues, x.notes, _ledger(x))


def run_project_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return planning.project_rule_check(x.issues, x.notes, x.command_defs)


def run_staff_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return planning.staff_utilisation(x.staff, x.issues, x.notes)


def run_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return ledger.month_close(x.notes, x.issues)


def run_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return history.label_history(x.issues, current_notes(history.with_label_changes(x.raw_notes)), x.label_ids)


def run_status_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.status_stays(run_label_history(spark, data_dir))


def _label_versions(x: Exports) -> DataFrame:
    changes = history.label_history(x.issues, current_notes(history.with_label_changes(x.raw_notes)), x.label_ids)
    return history.label_versions(x.issues, changes)


def run_label_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _label_versions(Exports(spark, data_dir))


def run_hours_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return history.hours_by_status(ledger.ledger_detail(x.notes, x.issues), _label_versions(x))


def run_linked_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return related.linked_projects(x.issues, current_notes(related.with_related(x.raw_notes)), _ledger(x))


def run_similar_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return related.similar_projects(Exports(spark, data_dir).issues)


def run_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.export_changes(scan(spark, table_path(data_dir, "issues"), RAW_ISSUES))


def run_closing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.closing_forecast(Exports(spark, data_dir).issues)


def run_people_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary of people per unit and day, and answer all periods from it."""
    x, out = Exports(spark, data_dir), run_dir(spark, "daily_people")
    people.daily_people(x.issues, x.notes).write.parquet(out)
    return people.people_by_period(spark.read.parquet(out))


def run_work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return people.work_sessions(x.notes, ledger.ledger_detail(x.notes, x.issues))


def run_unusual_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    x = Exports(spark, data_dir)
    return people.unusual_effort(_ledger(x), x.issues)


def run_shareable_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pseudonymous ledger and the project table of reportable projects."""
    x, out = Exports(spark, data_dir), run_dir(spark, "shareable")
    issues = sharing.reportable(x.issues)
    sharing.shareable_ledger(ledger.time_ledger(x.notes, issues), issues).write.parquet(f"{out}/ledger")
    sharing.shareable_projects(issues, projects.representative_year(issues, x.notes), wide.pivot_kpis(
        commands.kpi_facts(issues, x.notes, x.command_defs))).write.parquet(f"{out}/projects")
    return spark.read.parquet(f"{out}/ledger")


def run_leaver_erasure(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write an export folder without the personal data of long-gone staff; returns its notes."""
    out = out or run_dir(spark, "leaver_erasure")
    raw = scan(spark, table_path(data_dir, "notes"), RAW_NOTES)
    staff = Exports(spark, data_dir).staff
    gone = erasure.left_long_ago(raw)
    eraser = erasure.Eraser(staff.filter(gone))
    eraser.notes(raw).write.parquet(table_path(out, "notes"))
    eraser.issues(scan(spark, table_path(data_dir, "issues"), RAW_ISSUES)).write.parquet(table_path(out, "issues"))
    staff.filter(~gone).write.parquet(table_path(out, "staff"))
    return scan(spark, table_path(out, "notes"), RAW_NOTES).select(
        "note_id", "iid", "created_at", "updated_at", "author.username", "author.name", "system", "body")


# Snapshots -------------------------------------------------------------------------------

def _snapshot(x: Exports) -> DataFrame:
    return snapshot.project_snapshot(x.issues, _ledger(x), _kpi_facts(x, dated=True),
                                     _metadata_facts(x, dated=True))


def run_snapshot_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested project records, read them back with the declared schema."""
    out = run_dir(spark, "snapshot")
    snapshot.write_snapshot(_snapshot(Exports(spark, data_dir)), f"{out}/snapshot")
    return snapshot.read_snapshot(spark, f"{out}/snapshot")


def run_snapshot_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "snapshot_json")
    snapshot.write_snapshot_json(_snapshot(Exports(spark, data_dir)), f"{out}/projects.jsonl")
    return snapshot.read_snapshot_json(spark, f"{out}/projects.jsonl")


# Merges, incremental refresh, streams --------------------------------------------------

MERGE_BATCHES = 4
MERGE_ORDER = [2, 0, 3, 1, 0]   # out of order, and one batch applied twice


def run_issue_export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the issue export into a stored table in out-of-order, repeated batches."""
    from effortlens.plans.refresh import merge_issue_export, read_issue_store, split_batches
    store = f"{run_dir(spark, 'issue_store')}/issues"
    raw = Exports(spark, data_dir).raw_issues
    for _, batch in split_batches(raw, MERGE_BATCHES, MERGE_ORDER, key=["iid", "updated_at"]):
        merge_issue_export(spark, store, batch)
    return read_issue_store(spark, store)


def run_note_export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the note export into a stored table in out-of-order, repeated batches."""
    from effortlens.plans.refresh import merge_note_export, read_note_store, split_batches
    store = f"{run_dir(spark, 'note_store')}/notes"
    raw = Exports(spark, data_dir).raw_notes
    for _, batch in split_batches(raw, MERGE_BATCHES, MERGE_ORDER, key=["note_id", "updated_at"]):
        merge_note_export(spark, store, batch)
    return read_note_store(spark, store)


def run_ledger_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed the note export in out-of-order batches to the incremental ledger."""
    from effortlens.plans.refresh import ledger_refresh, split_batches
    x = Exports(spark, data_dir)
    refresh = ledger_refresh(spark, run_dir(spark, "ledger_refresh"), x.issues)
    batches = split_batches(x.raw_notes, MERGE_BATCHES, key=["note_id", "updated_at"])
    refresh.apply_all([batches[i] for i in MERGE_ORDER])
    return refresh.result().select(*ledger.LEDGER_COLUMNS)


def _stream(spark: SparkSession, data_dir: str, name: str, derive, prepare=entries.with_entry_texts) -> DataFrame:
    from effortlens.streaming.notes_stream import run_notes_stream
    x = Exports(spark, data_dir)
    return run_notes_stream(spark, table_path(data_dir, "notes"), x.issues, run_dir(spark, name), derive, prepare)


def run_notes_stream_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    from effortlens.streaming.notes_stream import ledger_rows
    return _stream(spark, data_dir, "stream_ledger", ledger_rows()).select(*ledger.LEDGER_COLUMNS)


def run_notes_stream_unit_month_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    from effortlens.streaming.notes_stream import unit_month_final, unit_month_rows
    return unit_month_final(_stream(spark, data_dir, "stream_unit_month", unit_month_rows()))


def run_notes_stream_daily_funding_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    from effortlens.streaming.notes_stream import daily_funding_final, daily_funding_rows
    return daily_funding_final(_stream(spark, data_dir, "stream_daily_funding", daily_funding_rows()))


def run_notes_stream_kpi_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    from effortlens.streaming.notes_stream import kpi_rows, kpi_texts
    x = Exports(spark, data_dir)
    return _stream(spark, data_dir, "stream_kpis", kpi_rows(x.command_defs), kpi_texts(x.command_defs)) \
        .select("iid", "note_id", "line_no", "kpi_name", "kpi_value", "time_kpi")


def run_idle_project_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    from effortlens.streaming.notes_stream import idle_project_alerts
    return idle_project_alerts(spark, table_path(data_dir, "notes"), Exports(spark, data_dir).issues, run_dir(spark, "idle_alerts"))


def run_notes_stream_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    from effortlens.streaming.notes_stream import activity_final, activity_rows, kpi_texts
    x = Exports(spark, data_dir)
    store = _stream(spark, data_dir, "stream_activity", activity_rows(x.command_defs), kpi_texts(x.command_defs))
    return activity_final(store, x.issues).select(*activity.ACTIVITY_COLUMNS)


def run_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges, v1 and v2 builds, reports and timesheets in order; see plans.full_refresh."""
    from effortlens.plans.full_refresh import full_refresh
    return full_refresh(spark, data_dir, run_dir(spark, "full_refresh"))
