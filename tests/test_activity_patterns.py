"""Jobs on label times, related projects, forecasts, sessions and unusual weeks against plain
Python over the same rows."""

from collections import defaultdict
from datetime import datetime, timedelta
from math import prod
from statistics import median

import pytest
from effortlens.plans import jobs
from effortlens.sources.exports import Exports


@pytest.fixture(scope="module")
def x(spark, small_dir):
    return Exports(spark, small_dir)


@pytest.fixture(scope="module")
def dims(spark, small_dir):
    return {r.iid: r for r in jobs.run_project_dimensions(spark, small_dir).collect()}


@pytest.fixture(scope="module")
def ledger(spark, small_dir):
    return jobs.run_time_ledger(spark, small_dir).collect()


@pytest.fixture(scope="module")
def versions(spark, small_dir):
    return jobs.run_label_versions(spark, small_dir).collect()


def test_label_versions_lead_back_in_time(spark, small_dir, x, versions):
    """Playing the history forward from the labels at the start gives the same times."""
    changes = defaultdict(list)
    for r in jobs.run_label_history(spark, small_dir).filter("label_name is not null").collect():
        changes[r.iid, r.label_name].append((r.changed_at, r.note_id, r.pos, r.action))
    today = {(r.iid, label) for r in x.issues.select("iid", "labels").collect() for label in r.labels if label is not None}
    want = set()
    for key in changes.keys() | today:
        steps, start = sorted(changes[key]), None
        on = [action == "removed" for *_, action in steps] + [key in today]
        spans = []
        for there, end in zip(on, [step[0] for step in steps] + [None]):
            if there and (start is None or end is None or start < end):
                if spans and spans[-1][1] == start and start is not None:
                    spans[-1][1] = end
                else:
                    spans.append([start, end])
            start = end
        want |= {(*key, *span) for span in spans}
    assert {tuple(r) for r in versions} == want and len(versions) == len(want)
    assert {(r.iid, r.label_name) for r in versions if r.valid_to is None} == today


def test_hours_by_status_add_up_to_the_ledger(spark, small_dir, ledger, versions):
    when = {r.note_id: r.effective_time for r in jobs.run_effective_times(spark, small_dir).collect()}
    status = defaultdict(list)
    for r in versions:
        if r.label_name.startswith("Status::") and r.label_name.count("::") == 1:
            status[r.iid].append((r.valid_from or datetime.min, r.valid_to or datetime.max, r.label_name[8:]))
    want = defaultdict(lambda: [0, 0])
    for r in ledger:
        held = "+".join(sorted({s for a, b, s in status[r.iid] if a <= when[r.note_id] < b})) or None
        want[r.iid, held][0] += 1
        want[r.iid, held][1] += r.timespent_s
    found = {(r.iid, r.status): [r.n_entries, round(r.hours * 3600)] for r in jobs.run_hours_by_status(spark, small_dir).collect()}
    assert found == want


def test_linked_projects_form_whole_groups(spark, small_dir, x, ledger):
    known = {r.iid for r in x.issues.select("iid").collect()}
    group = {i: {i} for i in known}
    for r in x.notes.filter("system and body like 'marked this issue as related to #%'").select("iid", "body").collect():
        other = r.body.removesuffix("\n").rpartition("#")[2]
        if other.isdigit() and len(other) < 19 and r.iid in known and int(other) in known:
            both = group[r.iid] | group[int(other)]
            group.update(dict.fromkeys(both, both))
    seconds = defaultdict(int)
    for r in ledger:
        seconds[r.iid] += r.timespent_s
    want = {(i, min(g), len(g), sum(seconds[j] for j in g)) for i, g in group.items() if len(g) > 1}
    found = jobs.run_linked_projects(spark, small_dir).collect()
    assert want and {tuple(r) for r in found} == want and len(found) == len(want)


def test_closing_forecast_is_the_product_limit_estimate(spark, small_dir, x, dims):
    rows = x.issues.select("iid", "created_at", "closed_at", "updated_at").collect()
    last, ages = max(r.updated_at for r in rows), defaultdict(list)
    for r in rows:
        if r.created_at and (r.closed_at or last) >= r.created_at:
            ages[dims[r.iid].size].append(((r.closed_at or last) - r.created_at, r.closed_at is not None))
    found = {(r["size"], r.weeks): (r.n_seen, r.closed_share) for r in jobs.run_closing_forecast(spark, small_dir).collect()}
    assert found.keys() == {(size, w) for size, seen in ages.items() for w in range(1, max(seen)[0] // timedelta(weeks=1) + 1)}
    for (size, weeks), (n_seen, share) in found.items():
        if weeks % 20 in (1, 7):
            seen, limit = ages[size], timedelta(weeks=weeks)
            closings = {age for age, closed in seen if closed and age <= limit}
            left = prod(1 - sum(a == t and c for a, c in seen) / sum(a >= t for a, _ in seen) for t in closings)
            assert n_seen == sum(a >= limit for a, _ in seen) and share == pytest.approx(1 - left)


def test_work_sessions_break_after_two_silent_hours(spark, small_dir, x, ledger):
    seconds, by = {r.note_id: r.timespent_s for r in ledger}, defaultdict(list)
    for r in x.notes.filter("username is not null and created_at is not null").select("username", "created_at", "note_id", "iid").collect():
        by[r.username].append((r.created_at, r.note_id, r.iid))
    want = set()
    for name, notes in by.items():
        sessions = []
        for note in sorted(notes):
            if not sessions or note[0] - sessions[-1][-1][0] > timedelta(hours=2):
                sessions.append([])
            sessions[-1].append(note)
        want |= {(name, s[0][0], s[-1][0], len(s), len({i for _, _, i in s}), sum(seconds.get(n, 0) for _, n, _ in s)) for s in sessions}
    found = jobs.run_work_sessions(spark, small_dir).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_unusual_weeks_stand_out_from_half_a_year(spark, small_dir, ledger, dims):
    series = defaultdict(lambda: defaultdict(int))
    for r in ledger:
        day = r.time_spentat.date()
        for kind, name in (("person", r.spender), ("unit", dims[r.iid].unit)):
            if name is not None:
                series[kind, name][day - timedelta(days=day.weekday())] += r.timespent_s
    want = {}
    for key, weeks in series.items():
        every = [min(weeks) + timedelta(weeks=i) for i in range((max(weeks) - min(weeks)).days // 7 + 1)]
        for i, week in enumerate(every[26:]):
            before = [weeks.get(w, 0) for w in every[i:i + 26]]
            usual = median(before)
            spread = median(abs(s - usual) for s in before)
            if abs(weeks.get(week, 0) - usual) > max(28800, 5 * spread):
                want[(*key, week)] = (weeks.get(week, 0), usual, spread)
    found = {(r.kind, r.name, r.week): (r.seconds, r.usual_s, r.spread_s) for r in jobs.run_unusual_effort(spark, small_dir).collect()}
    assert want and found == want
