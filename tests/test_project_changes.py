"""Jobs on changes, likeness, silences and erasure, checked against plain-Python versions."""

from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
import regex

from effortlens.operators.erasure import Eraser
from effortlens.plans import jobs
from effortlens.sources.exports import RAW_ISSUES, RAW_NOTES, STAFF, Exports, scan, table_path


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def raw(spark, folder, name, schema):
    return scan(spark, table_path(folder, name), schema).collect()


def instant(text):
    try:
        return datetime.fromisoformat(text).astimezone(timezone.utc).replace(tzinfo=None)
    except (TypeError, ValueError):
        return None


def test_every_changed_field_is_listed_once(spark, folder):
    versions = defaultdict(dict)
    for r in raw(spark, folder, "issues", RAW_ISSUES):
        if (at := instant(r.updated_at)) is not None:
            stats = r.time_stats or (None, None)
            versions[r.iid][at] = {
                "title": r.title, "state": r.state, "due_date": r.due_date, "description": r.description,
                "assignee": ",".join(a.username for a in r.assignees or [] if a and a.username is not None),
                "time_estimate": None if stats[0] is None else str(stats[0]),
                "total_time_spent": None if stats[1] is None else str(stats[1]),
                "labels": set(r.labels or []) - {None}}
    want = set()
    for iid, by_time in versions.items():
        times = sorted(by_time)
        for before, now in zip(times, times[1:]):
            old, new = by_time[before], by_time[now]
            for field in old:
                if old[field] != new[field]:
                    a, b = old[field], new[field]
                    if field == "labels":
                        a, b = (",".join(sorted(s)) if s else None for s in (a - b, b - a))
                    want.add((iid, now, field, a, b))
    found = [tuple(r) for r in jobs.run_export_changes(spark, folder).collect()]
    assert want and set(found) == want and len(found) == len(want)


def most_similar(projects, at_least=0.8):
    """(iid, similar_iid, similarity) from (iid, created_at, title, description), by comparing all."""
    words = {}
    for iid, created, title, description in projects:
        found = frozenset(w.lower() for w in regex.findall(r"[\p{L}\p{Nd}]+", f"{title or ''} {description or ''}"))
        if found and created is not None:
            words[created, iid] = found
    best = set()
    for key, mine in words.items():
        near = [(-len(mine & other) / len(mine | other), earlier) for earlier, other in words.items() if earlier < key]
        if near and -min(near)[0] >= at_least:
            best.add((key[1], min(near)[1][1], -min(near)[0]))
    return best


def test_silent_projects_by_walking_their_activities(spark, folder):
    x = Exports(spark, folder)
    issues = {r.iid: r for r in x.issues.select("iid", "created_at", "closed_at").collect()}
    notes = x.notes.select("iid", "created_at").collect()
    active = {iid: {r.created_at} for iid, r in issues.items()}
    for n in notes:
        if n.iid in active:
            active[n.iid].add(n.created_at)
    latest = max(r.created_at for r in [*issues.values(), *notes] if r.created_at is not None)
    want = set()
    for iid, times in active.items():
        order = [*sorted(t for t in times if t is not None), None]
        for at, following in zip(order, order[1:]):
            alert = at + timedelta(days=180)
            closed = issues[iid].closed_at
            if (following is None or following > alert) and alert < latest and (closed is None or closed > alert):
                want.add((iid, at, alert, following))
    found = [tuple(r) for r in jobs.run_idle_project_alerts(spark, folder).collect()]
    assert want and set(found) == want and len(found) == len(want)


def test_a_late_note_withdraws_an_alert(spark, tmp_path):
    from effortlens.streaming.notes_stream import idle_project_alerts
    day = lambda n: datetime(2024, 1, 1) + timedelta(days=n)
    issues = spark.createDataFrame([(1, day(0), None), (2, day(0), day(100)), (3, day(0), None)], "iid long, created_at timestamp_ntz, closed_at timestamp_ntz")

    def arrive(note_id, iid, n):
        at = day(n).isoformat() + "Z"
        spark.createDataFrame([(note_id, iid, at, at, ("ada", "Ada"), False, "made up for the test")], RAW_NOTES).write.mode("append").parquet(f"{tmp_path}/notes")
        found = idle_project_alerts(spark, f"{tmp_path}/notes", issues, f"{tmp_path}/state").collect()
        return {(r.iid, r.silent_since, r.resumed_at) for r in found}

    assert arrive(10, 1, 180) == set()
    # Time passes by a note on another project.
    assert arrive(11, 1, 181) == {(3, day(0), None)}
    assert arrive(12, 3, 300) == {(3, day(0), day(300))}
    assert arrive(13, 3, 150) == set()
    assert arrive(14, 2, 400) == {(1, day(181), None)}


def test_a_note_on_a_missing_project_lets_time_pass(spark, tmp_path):
    from effortlens.streaming.notes_stream import idle_project_alerts
    start, late = datetime(2024, 1, 1), "2024-12-01T00:00:00Z"
    issues = spark.createDataFrame([(1, start, None)], "iid long, created_at timestamp_ntz, closed_at timestamp_ntz")
    spark.createDataFrame([(10, 99, late, late, ("ada", "Ada"), False, "made up for the test")], RAW_NOTES).write.parquet(f"{tmp_path}/notes")
    found = idle_project_alerts(spark, f"{tmp_path}/notes", issues, f"{tmp_path}/state").collect()
    assert [(r.iid, r.silent_since, r.resumed_at) for r in found] == [(1, start, None)]


def test_silences_read_the_notes_once_and_join_nothing(spark, folder):
    from effortlens.operators.idle import silences
    x = Exports(spark, folder)
    plan = silences(x.issues, x.notes)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("note_id") and plan.count("Relation") == 2


def test_erased_people_leave_no_trace(spark, folder, tmp_path):
    once = jobs.run_leaver_erasure(spark, folder, f"{tmp_path}/once").collect()
    notes = raw(spark, folder, "notes", RAW_NOTES)
    latest = max(t for t in (instant(n.created_at) for n in notes) if t).date()
    staff = raw(spark, folder, "staff", STAFF)
    gone = [s for s in staff if s.end_date and (latest - s.end_date).days > 730]
    terms = sorted({t for s in gone for t in (s.username, s.name, s.email) if t}, key=len, reverse=True)
    pattern = regex.compile(r"(?<![\p{L}\p{Nd}_-])(?:" + "|".join(map(regex.escape, terms)) + r")(?![\p{L}\p{Nd}_-])", regex.I)
    names = {s.username for s in gone}

    def clean(n):
        author = ("ghost", "Ghost User") if n.author and n.author.username in names else tuple(n.author or (None, None))
        body = n.body if n.body is None or not terms else pattern.sub("ghost", n.body)
        return (n.note_id, n.iid, n.created_at, n.updated_at, *author, n.system, body)

    assert sorted(map(tuple, once), key=repr) == sorted(map(clean, notes), key=repr)
    assert {s.username for s in raw(spark, f"{tmp_path}/once", "staff", STAFF)} == {s.username for s in staff} - names
    issues = raw(spark, f"{tmp_path}/once", "issues", RAW_ISSUES)
    assert not any(pattern.search(text or "") for i in issues for text in (i.title, i.description)) or not terms
    again = jobs.run_leaver_erasure(spark, f"{tmp_path}/once", f"{tmp_path}/twice").collect()
    assert sorted(again, key=repr) == sorted(once, key=repr)


def test_names_are_replaced_only_as_whole_words(spark):
    people = spark.createDataFrame([("ada", "Ada L", "ada@example.org"), ("bo.x", "Åke", ""), ("q\\E$1", None, None)], "username string, name string, email string")
    texts = ["@ada, ADA L: ada@example.org", "adam ada-b _ada ada_", "åke ÅKE bo.x box", "q\\e$1  ada\n", "", None]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, body string").select("i", Eraser(people).text("body")).orderBy("i")
    assert [r.body for r in found.collect()] == ["@ghost, ghost: ghost", "adam ada-b _ada ada_", "ghost ghost ghost box", "ghost  ghost\n", "", None]
