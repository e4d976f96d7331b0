"""Tables for planning: backlog, estimates against logged time, rule breaks, utilisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from effortlens.config import LOCAL_TZ
from effortlens.functions.timestamps import to_local, year_month
from effortlens.operators.commands import command_texts, load_defs, parse_commands
from effortlens.operators.entries import annotate_entries
from effortlens.operators.labels import add_project_dimensions, label_kind
from effortlens.operators.ledger import ledger_detail

FINAL_STATUSES = ["6-Done", "8-Cancelled"]
DONE_STATUS = "6-Done"


def backlog_by_month(issues: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Projects opened, closed and still open per unit and month, quiet months included."""
    month = lambda c: F.trunc(to_local(F.col(c), tz).cast("date"), "month")
    units = add_project_dimensions(issues.select("iid", "labels", "created_at", "closed_at"))
    one, none = F.lit(1), F.lit(0)
    events = units.select("unit", F.inline(F.array(
        F.struct(month("created_at").alias("m"), one.alias("opened"), none.alias("closed")),
        F.struct(month("closed_at").alias("m"), none.alias("opened"), one.alias("closed"))))).filter("m is not null") \
        .groupBy("unit", "m").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    first, last = events.agg(F.min("m"), F.max("m")).first()
    every_month = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH")))
    # Added as rows of zeros, so that a null unit needs no join.
    quiet = units.select("unit").distinct().select("unit", every_month.alias("m"), none.cast("long").alias("opened"), none.cast("long").alias("closed"))
    so_far = Window.partitionBy("unit").orderBy("m")
    return events.union(quiet).groupBy("unit", "m").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")) \
        .select("unit", F.date_format("m", "yyyy-MM").alias("month"), "opened", "closed",
                F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_at_end"))


def first_estimates(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """(iid, first_s): the first positive estimate noted, else the issue's own if positive."""
    noted = annotate_entries(notes).filter("estimate_s > 0").groupBy("iid") \
        .agg(F.min_by("estimate_s", F.struct("created_at", "note_id")).alias("_noted"))
    first = F.coalesce("_noted", F.when(F.col("time_estimate") > 0, F.col("time_estimate")))
    return issues.select("iid", "time_estimate").join(noted, "iid", "left").select("iid", first.alias("first_s")).filter("first_s is not null")


def estimate_accuracy(issues: DataFrame, notes: DataFrame, ledger: DataFrame) -> DataFrame:
    """Logged time against the first estimate per size class, unit and state."""
    logged = ledger.groupBy("iid").agg(F.sum("timespent_s").alias("_logged"))
    p = add_project_dimensions(issues.select("iid", "labels", "state")).join(first_estimates(issues, notes), "iid") \
        .join(logged, "iid", "left").withColumn("logged", F.coalesce("_logged", F.lit(0)))
    return p.groupBy("size", "unit", "state").agg(
        F.count("*").alias("n_projects"), F.sum("first_s").alias("estimate_s"), F.sum("logged").alias("logged_s"),
        (F.sum("logged") / F.sum("first_s")).alias("ratio"),
        F.median(F.col("logged") / F.col("first_s")).alias("median_ratio"),
        F.count_if(F.col("logged") > F.col("first_s")).alias("n_over"))


def project_rule_check(issues: DataFrame, notes: DataFrame, defs: DataFrame) -> DataFrame:
    """One row per project and tracking rule that it breaks."""
    found = parse_commands(command_texts(issues, notes), load_defs(defs, ["kpi", "metadata"])).filter("ok")
    told = found.groupBy("iid").agg(
        F.bool_or((F.col("name") == "contact") & (F.col("str_value") != "")).alias("_contact"),
        F.bool_or(F.col("name") == "timesaved").alias("_timesaved"))
    labels = F.coalesce("labels", F.array().cast("array<string>"))
    p = issues.select("iid", "title", "assignee", "state", "time_estimate", F.transform(labels, label_kind).alias("_kinds")).join(told, "iid", "left")
    values = lambda kind: F.transform(F.filter("_kinds", lambda k: k["kind"] == kind), lambda k: k["value"])
    lacks = lambda c: ~F.coalesce(F.col(c), F.lit(False))
    status = values("status")
    broken = {
        **{f"no_{kind}": F.size(values(kind)) == 0 for kind in ("unit", "funding", "size", "status")},
        "several_units": F.size(F.array_distinct(values("unit"))) > 1,
        "no_estimate": F.coalesce("time_estimate", F.lit(0)) <= 0,
        "no_contact": lacks("_contact"),
        "not_closed": (F.col("state") == "opened") & F.arrays_overlap(status, F.array(*map(F.lit, FINAL_STATUSES))),
        "no_timesaved": F.array_contains(status, DONE_STATUS) & lacks("_timesaved"),
    }
    rules = F.array_compact(F.array(*[F.when(condition, name) for name, condition in broken.items()]))
    return p.select("iid", F.explode(rules).alias("rule"), "title", "assignee")


def staff_utilisation(staff: DataFrame, issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Logged hours against working hours per staff member and month of employment.

    Working hours are Mondays to Fridays times the person's daily hours; holidays and leave
    are ignored. Open-ended employment runs to the end of the latest note's month.
    """
    latest = notes.agg(F.last_day(F.max("created_at").cast("date"))).first()[0]
    end = F.coalesce("end_date", F.lit(latest).cast("date"))
    first, last = F.trunc("start_date", "month"), F.trunc(end, "month")
    months = staff.select("username", "name", "day_hours", "start_date", end.alias("end"), F.explode(
        F.when(first <= last, F.sequence(first, F.greatest(first, last), F.expr("INTERVAL 1 MONTH")))).alias("m"))
    begin, until = F.greatest("start_date", "m"), F.least("end", F.last_day("m"))
    days = F.when(begin <= until, F.size(F.filter(F.sequence(begin, F.greatest(begin, until)), lambda d: F.weekday(d) < 5))).otherwise(0)
    logged = ledger_detail(notes, issues).groupBy("username", F.col("yearmonth").alias("month")).agg((F.sum("timespent_s") / 3600.0).alias("_h"))
    return months.select("username", year_month(F.col("m")).alias("month"), "name", (F.col("day_hours") * days).alias("capacity_h")) \
        .join(logged, ["username", "month"], "left") \
        .select("username", "month", "name", "capacity_h", F.coalesce("_h", F.lit(0.0)).alias("logged_h"),
                F.try_divide(F.coalesce("_h", F.lit(0.0)), F.nullif("capacity_h", F.lit(0.0))).alias("utilisation"))
