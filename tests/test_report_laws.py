"""Jobs checked by what must hold between their results."""

from collections import Counter, defaultdict

import pytest

from effortlens.plans import jobs
from effortlens.sources.exports import Exports


def rows(job, spark, data_dir):
    return getattr(jobs, f"run_{job}")(spark, data_dir).collect()


@pytest.fixture(scope="module")
def ledger(spark, small_dir):
    return rows("time_ledger", spark, small_dir)


def test_month_close_adds_up_to_the_ledger(spark, small_dir, ledger):
    posted, want = Counter(), Counter()
    for r in rows("month_close", spark, small_dir):
        assert r.posting_month >= r.work_month and r.is_correction == (r.posting_month > r.work_month)
        posted[r.iid, r.work_month] += r.posted_s
    for r in ledger:
        want[r.iid, r.yearmonth] += r.timespent_s
    assert {k: v for k, v in posted.items() if v} == {k: v for k, v in want.items() if v}


def test_series_is_the_cumulative_table_in_long_form(spark, small_dir):
    wide, long = rows("cumulative_spent_saved", spark, small_dir), rows("spent_saved_series", spark, small_dir)
    want = {(r.iid, r.time, name, value) for r in wide for name, value in (("time spent", r.spent_h), ("time saved", r.saved_h))}
    assert want and {(r.iid, r.time, r.variable, r.value) for r in long} == want and len(long) == len(want)


def test_active_funding_types_had_a_positive_day(spark, small_dir):
    days = rows("daily_funding_hours", spark, small_dir)
    want = {(r.author, r.month, r.funding) for r in days if r.hours > 0}
    found = rows("active_funding_types", spark, small_dir)
    assert want and {(r.author, r.month, r.funding) for r in found} == want and len(found) == len(want)


def test_pivoted_tasks_hold_each_project_s_tasks(spark, small_dir):
    tasks = defaultdict(set)
    for r in rows("project_tasks", spark, small_dir):
        tasks[r.iid].add(r.task)
    found = rows("pivot_tasks", spark, small_dir)
    assert {r.iid for r in found} == tasks.keys()
    for r in found:
        assert sum(v is True for k, v in r.asDict().items() if k != "iid") == len(tasks[r.iid])
        assert all(v in (True, None) for k, v in r.asDict().items() if k != "iid")


def test_an_entry_with_two_faults_is_rejected_once_for_its_duration(spark):
    from effortlens.operators.quality import rejected_records
    from effortlens.sources.exports import RAW_NOTES, builtin_command_defs, type_notes
    from tests.scenario import scenario
    issues, _ = scenario(spark)
    at = "2021-02-01T08:00:00Z"
    notes = type_notes(spark.createDataFrame([
        (1, 1, at, at, ("ada", "Ada"), True, "added 3xy of time spent at 2023-02-30"),
        (2, 1, at, at, ("ada", "Ada"), True, "added 3h of time spent at 2023-02-30")], RAW_NOTES))
    found = rejected_records(issues, notes, builtin_command_defs(spark)).filter("source = 'note'").collect()
    assert sorted((r.note_id, r.reason) for r in found) == [(1, "duration"), (2, "date")]


def test_stays_follow_the_label_history(spark, small_dir):
    history = [r for r in rows("label_history", spark, small_dir) if (r.label_name or "").startswith("Status::") and r.label_name.count("::") == 1]
    stays = {(r.note_id, r.pos): r for r in rows("status_stays", spark, small_dir)}
    assert stays.keys() == {(r.note_id, r.pos) for r in history if r.action == "added"}
    by_iid = defaultdict(list)
    for r in sorted(history, key=lambda r: (r.changed_at, r.note_id, r.pos)):
        by_iid[r.iid].append(r)
    for changes in by_iid.values():
        for i, r in enumerate(changes):
            if r.action == "added":
                end = next((c.changed_at for c in changes[i + 1:] if c.action == "added" or c.label_name == r.label_name), None)
                assert stays[r.note_id, r.pos].ended_at == end


def test_backlog_balances(spark, small_dir):
    opened, found = Counter(), defaultdict(list)
    for r in rows("backlog_by_month", spark, small_dir):
        found[r.unit].append(r)
        opened[r.unit] += r.opened
    assert sum(opened.values()) == Exports(spark, small_dir).issues.filter("created_at is not null").count()
    for months in found.values():
        still = 0
        for r in sorted(months, key=lambda r: r.month):
            still += r.opened - r.closed
            assert r.open_at_end == still


def test_shared_tables_hold_no_names(spark, small_dir, ledger):
    found = rows("shareable_export", spark, small_dir)
    names = {r.spender for r in ledger}
    assert found and not names & {v for r in found for v in r.asDict().values() if isinstance(v, str)}
    assert {r.note_id for r in found} <= {r.note_id for r in ledger}
