"""Analyses built on the ledger, the project table and the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effortlens.config import KPI_NAMES
from effortlens.functions.durations import duration_label
from effortlens.functions.timestamps import year_month
from effortlens.operators.busy import with_issue
from effortlens.operators.labels import add_project_dimensions


def _with_dims(ledger: DataFrame, issues: DataFrame, *cols: str) -> DataFrame:
    dims = add_project_dimensions(issues.select("iid", "labels")).select("iid", *cols)
    return with_issue(ledger, dims, "left")


def duration_summary(df: DataFrame, by: list[str], seconds: str, rounding: int | None = 3600) -> DataFrame:
    """Total `seconds` per group of `by`, labelled in work units ('1mo1h'), plain and
    rounded half-to-even to a multiple of `rounding` seconds."""
    totals = df.groupBy(*by).agg(F.sum(seconds).cast("bigint").alias("seconds"))
    labels = [duration_label(F.col("seconds")).alias("label")]
    if rounding:
        labels.append(duration_label(F.col("seconds"), rounding).alias("label_h"))
    return totals.select(*by, "seconds", *labels)


def effort_summary(ledger: DataFrame, issues: DataFrame, rounding: int = 3600) -> DataFrame:
    """Ledger seconds per unit, labelled in work units, unrounded and rounded."""
    return duration_summary(_with_dims(ledger, issues, "unit"), ["unit"], "timespent_s", rounding)


def stale_open_projects(issues: DataFrame, notes: DataFrame, idle_days: int = 180) -> DataFrame:
    """Open issues whose last activity is more than `idle_days` before the latest activity."""
    last_note = notes.groupBy("iid").agg(F.max("created_at").alias("_last_note"))
    # The instant idle time is measured to: one scalar from a global aggregate.
    ref = issues.select(F.max("created_at").alias("t")) \
        .unionByName(notes.select(F.max("created_at").alias("t"))).agg(F.max("t")).first()[0]
    ref_col = F.lit(ref.isoformat(sep=" ") if ref is not None else None).cast("timestamp_ntz")
    opened = issues.filter(F.col("state") == "opened").join(last_note, "iid", "left") \
        .select("iid", "title", F.greatest("created_at", "_last_note").alias("last_activity"))
    # Difference of two UTC wall-clock values: no session time zone is involved.
    idle = F.floor(F.timestamp_diff("MICROSECOND", F.col("last_activity"), ref_col) / 86400e6)
    return opened.filter(F.col("last_activity") < ref_col - F.expr(f"INTERVAL {idle_days} DAYS")) \
        .select("iid", "title", "last_activity", idle.cast("int").alias("idle_days"))


def top_contributors_per_unit(ledger: DataFrame, issues: DataFrame, top: int = 3) -> DataFrame:
    """The `top` spenders by positive hours on each unit's projects."""
    per = _with_dims(ledger, issues, "unit").filter(F.col("unit").isNotNull()) \
        .groupBy("unit", "spender").agg(F.sum("timespent_s").alias("_s")).filter(F.col("_s") > 0)
    w = Window.partitionBy("unit").orderBy(F.desc("_s"), F.col("spender").cast("binary"))
    return per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top) \
        .select("unit", "rank", "spender", (F.col("_s") / 3600.0).alias("hours"))


def effort_rollup(ledger: DataFrame, issues: DataFrame) -> DataFrame:
    """Hours by unit, funding and year with unit-funding, unit and grand subtotals."""
    base = _with_dims(ledger, issues, "unit", "funding") \
        .withColumn("year", F.substring("yearmonth", 1, 4).cast("int"))
    r = base.rollup("unit", "funding", "year").agg(
        F.sum("timespent_s").alias("_s"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return r.select(level.cast("int").alias("level"), "unit", "funding", "year",
                    (F.col("_s") / 3600.0).alias("hours"))


def contact_directory(metadata: DataFrame) -> DataFrame:
    """Each distinct non-empty contact with the projects naming it."""
    c = metadata.filter((F.col("metadata_name") == "contact") & (F.col("metadata_value") != "")) \
        .select(F.col("metadata_value").alias("contact"), "iid").distinct()
    return c.groupBy("contact").agg(F.count("iid").alias("n_projects"),
                                    F.array_sort(F.collect_list("iid")).alias("iids"))


def uncatalogued_labels(issues: DataFrame, catalog: DataFrame) -> DataFrame:
    """Labels missing from the catalogue, and catalogue labels no issue uses."""
    used = issues.select("iid", F.explode("labels").alias("label")).distinct() \
        .groupBy("label").agg(F.count("iid").alias("n_issues"))
    names = catalog.select(F.col("label_name").alias("label"))
    missing = used.join(names, "label", "left_anti") \
        .select("label", F.lit("uncatalogued").alias("status"), "n_issues")
    unused = names.join(used, "label", "left_anti") \
        .select("label", F.lit("unused").alias("status"), F.lit(0).cast("bigint").alias("n_issues"))
    return missing.unionByName(unused)


def project_activity_span(issues: DataFrame, notes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per issue: note and author counts, first and last note, ledger entries and total."""
    n = notes.groupBy("iid").agg(
        F.count(F.lit(1)).alias("n_notes"), F.count_distinct("author").alias("n_authors"),
        F.min("created_at").alias("first_note_at"), F.max("created_at").alias("last_note_at"))
    l = ledger.groupBy("iid").agg(F.count(F.lit(1)).alias("n_entries"), F.sum("timespent_s").alias("ledger_s"))
    return issues.select("iid").join(n, "iid", "left").join(l, "iid", "left").select(
        "iid", F.coalesce("n_notes", F.lit(0)).cast("bigint").alias("n_notes"),
        F.coalesce("n_authors", F.lit(0)).cast("bigint").alias("n_authors"),
        "first_note_at", "last_note_at",
        F.coalesce("n_entries", F.lit(0)).cast("bigint").alias("n_entries"),
        F.coalesce("ledger_s", F.lit(0)).cast("bigint").alias("ledger_s"))


def unit_year_savings(issues: DataFrame, years: DataFrame, kpi_sums: DataFrame) -> DataFrame:
    """Saved against spent seconds per unit and representative year."""
    p = add_project_dimensions(issues.select("iid", "total_time_spent", "labels")) \
        .join(years, "iid", "left").join(kpi_sums.select("iid", "timesaved_s"), "iid", "left")
    g = p.groupBy("unit", "year").agg(
        F.coalesce(F.sum("timesaved_s"), F.lit(0)).cast("bigint").alias("saved_s"),
        F.coalesce(F.sum("total_time_spent"), F.lit(0)).cast("bigint").alias("spent_s"))
    return g.withColumn("multiplier", F.try_divide(F.col("saved_s").cast("double"),
                                                   F.nullif(F.col("spent_s"), F.lit(0)).cast("double")))


def unit_year_kpis(issues: DataFrame, years: DataFrame, kpi_sums: DataFrame) -> DataFrame:
    """Number of projects and KPI sums per unit and representative year."""
    p = add_project_dimensions(issues.select("iid", "labels")).join(years, "iid", "left") \
        .join(kpi_sums, "iid", "left")
    return p.groupBy("unit", "year").agg(
        F.count(F.lit(1)).alias("n_projects"),
        F.sum("timesaved_s").cast("bigint").alias("timesaved_s"),
        *[F.sum(k).cast("bigint").alias(k) for k in KPI_NAMES if k != "timesaved"])


def approx_active_people(ledger: DataFrame, issues: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct spenders per unit and year-month."""
    return _with_dims(ledger, issues, "unit").groupBy("unit", "yearmonth") \
        .agg(F.approx_count_distinct("spender", rsd).cast("double").alias("people"))


def approx_effort_quantiles(ledger: DataFrame, issues: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of per-project ledger effort per size class."""
    effort = ledger.groupBy("iid").agg(F.sum("timespent_s").alias("effort_s"))
    sized = effort.join(add_project_dimensions(issues.select("iid", "labels")).select("iid", "size"), "iid")
    q = F.percentile_approx("effort_s", [0.5, 0.9, 0.99], accuracy)
    return sized.groupBy("size").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "size", "n", F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99"))


def ledger_totals(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("iid").agg(F.sum("timespent_s").alias("ledger_s"))


def ledger_reconciliation(issues: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger total against the tracker's own total per issue."""
    j = issues.select("iid", F.col("total_time_spent").alias("tracker_s")) \
        .join(ledger_totals(ledger), "iid", "left") \
        .withColumn("ledger_s", F.coalesce("ledger_s", F.lit(0)).cast("bigint"))
    return j.select("iid", "ledger_s", "tracker_s", (F.col("tracker_s") - F.col("ledger_s")).alias("diff_s"))


def estimate_overrun(issues: DataFrame, ledger: DataFrame) -> DataFrame:
    """Issues whose ledger total exceeds a positive estimate."""
    j = issues.filter(F.col("time_estimate") > 0).select("iid", "time_estimate") \
        .join(ledger_totals(ledger), "iid", "inner").filter(F.col("ledger_s") > F.col("time_estimate"))
    return j.select("iid", "time_estimate", F.col("ledger_s").cast("bigint").alias("ledger_s"),
                    (F.col("ledger_s") - F.col("time_estimate")).cast("bigint").alias("overrun_s"),
                    (F.col("ledger_s") / F.col("time_estimate")).alias("ratio"))


def person_month_hours(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("spender", "yearmonth").agg(
        (F.sum("timespent_s") / 3600.0).alias("hours"), F.count(F.lit(1)).alias("entries"))


def funding_month_hours(ledger: DataFrame, issues: DataFrame) -> DataFrame:
    return _with_dims(ledger, issues, "funding").groupBy("funding", "yearmonth") \
        .agg((F.sum("timespent_s") / 3600.0).alias("hours"))


def unit_month_hours(ledger: DataFrame, issues: DataFrame) -> DataFrame:
    return _with_dims(ledger, issues, "unit").groupBy("unit", "yearmonth") \
        .agg((F.sum("timespent_s") / 3600.0).alias("hours"))


def monthly_savings(kpis: DataFrame) -> DataFrame:
    """Time saved reported in notes per local year-month."""
    t = kpis.filter((F.col("kpi_name") == "timesaved") & F.col("time_kpi").isNotNull())
    return t.groupBy(year_month(F.col("time_kpi")).alias("yearmonth")).agg(
        F.sum("kpi_value").cast("bigint").alias("saved_s"),
        F.count_distinct("iid").alias("n_projects"), F.count(F.lit(1)).alias("n_reports"))


def staff_timesheet_gaps(staff: DataFrame, notes: DataFrame, daily: DataFrame) -> DataFrame:
    """Months of employment in which a staff member has no timesheet entry."""
    # The open end of employment: one scalar from a global aggregate.
    latest = notes.agg(F.max("created_at").cast("date")).first()[0]
    start = F.trunc("start_date", "month")
    end = F.trunc(F.coalesce(F.col("end_date"), F.lit(latest.isoformat() if latest else None).cast("date")), "month")
    # Employment that starts after the last month has no months yet.
    span = F.when(start <= end, F.sequence(start, F.greatest(start, end), F.expr("INTERVAL 1 MONTH")))
    months = staff.select("name", "username", F.explode(span).alias("_m"))
    months = months.select("name", "username", F.date_format("_m", "yyyy-MM").alias("month"))
    logged = daily.select(F.col("author").alias("name"), "month").distinct()
    return months.join(logged, ["name", "month"], "left_anti").select("name", "username", "month")


def kpi_by_author(kpis: DataFrame, notes: DataFrame) -> DataFrame:
    """KPIs reported in notes per note author and local year: report count and sums.

    Credits who brings in savings and outputs; descriptions have no author and are
    left out. Sums are null when the author never reported that KPI in the year.
    """
    k = kpis.filter(F.col("note_id").isNotNull()).join(notes.select("note_id", "author"), "note_id")
    return k.groupBy("author", F.year("time_kpi").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        *[F.sum(F.when(F.col("kpi_name") == n, F.col("kpi_value"))).cast("bigint").alias(n) for n in KPI_NAMES])


def assignee_workload(issues: DataFrame, ledger: DataFrame, recent_days: int = 90) -> DataFrame:
    """Open projects per assignee with their inferred duration and recent logged time.

    An issue with several assignees counts for each. recent_s is the ledger time of
    those projects whose local spent time lies within `recent_days` before the
    latest ledger time.
    """
    from effortlens.operators.projects import infer_duration
    latest = ledger.agg(F.max("time_spentat")).first()[0]
    since = F.lit(latest.isoformat(sep=" ") if latest else None).cast("timestamp_ntz") - \
        F.expr(f"INTERVAL {recent_days} DAYS")
    open_issues = infer_duration(add_project_dimensions(issues.filter(F.col("state") == "opened")
                                                        .select("iid", "assignee", "labels", "time_estimate",
                                                                "total_time_spent")))
    recent = ledger.filter(F.col("time_spentat") >= since).groupBy("iid") \
        .agg(F.sum("timespent_s").alias("_recent"))
    per_issue = open_issues.join(recent, "iid", "left").select(
        F.explode(F.array_distinct(F.filter(F.split("assignee", ","), lambda a: a != ""))).alias("assignee"),
        "iid", "duration_inferred_s", F.coalesce("_recent", F.lit(0)).alias("_recent"))
    return per_issue.groupBy("assignee").agg(
        F.count(F.lit(1)).alias("n_open"),
        F.sum("duration_inferred_s").cast("bigint").alias("inferred_s"),
        F.sum("_recent").cast("bigint").alias("recent_s"))
