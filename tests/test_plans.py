"""Plan properties that matter on large exports."""

import pytest

from effortlens.operators import quality
from effortlens.operators.entries import with_entry_texts
from effortlens.plans import jobs
from effortlens.sources.exports import RAW_ISSUES, RAW_NOTES, Exports, read_notes, scan


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "time_ledger", "kpi_facts", "metadata_facts", "extract_commands", "rejected_records",
    "representative_year", "reset_impact", "daily_funding_hours", "time_per_unit",
    "cumulative_spent_saved", "project_dimensions", "pivot_metadata", "near_miss_commands",
])
def test_no_python_evaluation(spark, small_dir, name):
    plan = _plan(getattr(jobs, f"run_{name}")(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_ledger_scans_are_pruned(spark, small_dir):
    """The ledger reads no issue text or labels, and no note flags."""
    physical = jobs.run_time_ledger(spark, small_dir)._jdf.queryExecution().toString() \
        .split("== Physical Plan ==")[1]
    for column in ("description", "labels", "title", "assignees", "system"):
        assert column not in physical, column


def test_no_unpartitioned_window_over_notes(spark, small_dir):
    for name in ["time_ledger", "reset_impact", "representative_year", "time_per_unit"]:
        plan = _plan(getattr(jobs, f"run_{name}")(spark, small_dir))
        assert "SinglePartition" not in plan, name


@pytest.mark.parametrize("name", ["daily_funding_hours", "time_ledger", "reset_impact"])
def test_durations_are_summed_once_and_late(spark, small_dir, name):
    """Each projection has one sum over a duration's tokens, and none comes before the
    latest version of a note is chosen."""
    plan = _plan(getattr(jobs, f"run_{name}")(spark, small_dir)).split("\n")
    assert max(line.count("aggregate(") for line in plan) == 1
    scans = [i for i, line in enumerate(plan) if "FileScan" in line and "notes.parquet" in line]
    for i in scans:
        latest = max(j for j in range(i) if "WindowGroupLimit" in plan[j])
        assert not any("aggregate(" in line for line in plan[latest:i])


def test_entries_are_matched_once(spark, small_dir):
    """The parts of a time entry are cut out without matching its body again."""
    notes = with_entry_texts(read_notes(spark, f"{small_dir}/notes.parquet"))
    assert "regexp_extract" not in _plan(notes.select("direction", "duration", "date_text"))


def test_labels_are_split_without_a_regex(spark, small_dir):
    assert "split(" not in _plan(jobs.run_project_dimensions(spark, small_dir))


def test_corrections_gather_no_label_changes(spark, small_dir):
    """A busy issue's label changes are compared with its months, not carried by each entry."""
    assert "collect_list" not in _plan(jobs.run_timesheet_corrections(spark, small_dir))


@pytest.fixture
def no_broadcast(spark):
    """Joins as on large tables."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _shuffled(df):
    """The column names of every shuffle."""
    found = []

    def visit(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return visit(node.initialPlan())
        if node.nodeName() == "Exchange":
            found.append([node.output().apply(i).name() for i in range(node.output().size())])
        for i in range(node.children().size()):
            visit(node.children().apply(i))

    visit(df._jdf.queryExecution().executedPlan())
    return found


def test_activity_log_shuffles_project_texts_by_issue_only(spark, small_dir, no_broadcast):
    """Notes meet their KPIs before they carry their project's name and labels."""
    shuffles = _shuffled(jobs.activity_rows(Exports(spark, small_dir)))
    assert shuffles and not [s for s in shuffles if "project" in s and "author" in s]


def test_quarantine_shuffles_note_texts_once(spark, small_dir, no_broadcast):
    issues, notes = scan(spark, f"{small_dir}/issues.parquet", RAW_ISSUES), scan(spark, f"{small_dir}/notes.parquet", RAW_NOTES)
    assert not [s for s in _shuffled(quality.quarantine_notes(notes, issues)) if "body" in s]
    assert len([s for s in _shuffled(quality.clean_current(issues, notes)[1]) if "body" in s]) == 1
