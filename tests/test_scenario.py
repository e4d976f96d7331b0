"""The four-issue scenario through every stage, with results worked out by hand."""

import datetime as dt

import pytest

from effortlens.operators import (commands, insights, labels, ledger, quality,
                                  )
from effortlens.sources.exports import builtin_command_defs
from tests.scenario import scenario


@pytest.fixture(scope="module")
def tables(spark):
    issues, notes = scenario(spark)
    defs = builtin_command_defs(spark)
    kpis = commands.kpi_facts(issues, notes, defs)
    return issues, notes, defs, kpis


def test_ledger(tables):
    issues, notes, _, _ = tables
    rows = {r.note_id: r for r in ledger.time_ledger(notes, issues).collect()}
    assert {k: v.timespent_s for k, v in rows.items()} == {103: 14400, 104: -1800, 201: 21600, 202: 7200, 301: 3600}
    assert rows[201].yearmonth == "2021-02"
    assert rows[201].time_spentat == dt.datetime(2021, 2, 1, 0, 30)
    assert rows[103].time_spentat == dt.datetime(2021, 2, 1, 0, 0)


def test_resets(tables):
    issues, notes, _, _ = tables
    cancelled = {r.note_id: r.cancelled for r in ledger.apply_resets(notes).collect()}
    assert cancelled == {101: True, 103: False, 104: False, 201: False, 202: False, 301: False}
    assert {r.note_id for r in ledger.apply_resets(notes, "drop").collect()} == {103, 104, 201, 202, 301}
    assert {r.note_id: r.seconds for r in ledger.apply_resets(notes, "zero").collect()}[101] == 0
    impact = ledger.reset_impact(notes, issues).collect()
    assert [(r.note_id, r.cancelled_entries, r.cancelled_s) for r in impact] == [(102, 1, 18000)]


def test_effective_times(tables):
    from effortlens.operators.entries import effective_times
    _, notes, _, _ = tables
    t = {r.note_id: r.effective_time for r in effective_times(notes).collect()}
    assert t[101] == dt.datetime(2021, 1, 31, 22, 0)
    assert t[201] == dt.datetime(2021, 1, 31, 22, 30)
    assert t[105] == dt.datetime(2021, 2, 10, 8, 0)


def test_dimensions(tables):
    issues = tables[0]
    v2 = {r.iid: r for r in labels.project_dimensions(issues).collect()}
    v1 = {r.iid: r for r in labels.activity_dimensions(issues).collect()}
    bill = {r.iid: r.funding for r in labels.billing_funding(issues).collect()}
    assert (v2[4].unit, v2[4].funding) == ("ENG+ARTS", "Unit+ITS")
    assert (v1[4].unit, v1[4].funding) == ("ENG-ARTS", "Unit-ITS")
    assert bill[4] == "ITS"
    assert (v2[3].funding, v1[3].funding, bill[3]) == (None, "Unknown", "unknown")
    assert v2[1].unit1 == "SCI"


def test_rejects(tables):
    issues, notes, defs, _ = tables
    rows = quality.rejected_records(issues, notes, defs).collect()
    assert [(r.source, r.note_id, r.reason, r.text) for r in rows] == \
        [("note", 302, "value", "publications are planned")]


def test_effort_summary(tables):
    issues, notes, _, _ = tables
    s = {r.unit: (r.seconds, r.label, r.label_h) for r in
         insights.effort_summary(ledger.time_ledger(notes, issues), issues).collect()}
    assert s["SCI:CS"] == (12600, "3h30m", "4h")
    assert s[None] == (3600, "1h", "1h")
