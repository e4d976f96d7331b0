"""Effort data that may leave the team: no names, addresses or free text."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortlens.operators.busy import with_issue
from effortlens.operators.labels import add_project_dimensions, project_tasks
from effortlens.operators.wide import task_lists

#: Labels of projects that must not be reported.
NOT_REPORTED = ["a_NoReport", "Status::9-Special"]


def reportable(issues: DataFrame) -> DataFrame:
    marked = F.arrays_overlap("labels", F.array(*map(F.lit, NOT_REPORTED)))
    return issues.filter(~F.coalesce(marked, F.lit(False)))


def shareable_ledger(ledger: DataFrame, issues: DataFrame, key: str | None = None) -> DataFrame:
    """The ledger of `issues` with pseudonyms for people.

    A pseudonym is a hash of the name and a random key. The key is forgotten after the run,
    so nobody can test names against the result, and two runs can't be linked. Since the
    key differs between calls, store the result before using it more than once.
    """
    key = key or secrets.token_hex(32)
    dims = add_project_dimensions(issues.select("iid", "labels")).select("iid", "unit", "funding")
    person = F.sha2(F.concat(F.lit(key), F.col("spender")), 256)
    return with_issue(ledger, dims).select("note_id", "iid", person.alias("person"), "unit", "funding", "yearmonth", "timespent_s")


def shareable_projects(issues: DataFrame, years: DataFrame, kpi_sums: DataFrame) -> DataFrame:
    """Dimensions, year, totals, tasks and KPI sums of `issues`."""
    dims = add_project_dimensions(issues.select("iid", "state", "labels", "time_estimate", "total_time_spent")).drop("labels")
    return dims.join(years, "iid", "left").join(task_lists(project_tasks(issues)), "iid", "left").join(kpi_sums, "iid", "left")
