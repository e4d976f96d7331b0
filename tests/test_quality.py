"""Quarantine reasons and near-miss commands on rows built for the test."""

from collections import Counter

from effortlens.operators import commands, quality
from effortlens.sources.exports import RAW_ISSUES, RAW_NOTES, builtin_command_defs, type_issues, type_notes


def _issue(iid, created, updated, due=None):
    return (iid, "t", "opened", created, updated, None, due, (0, 0), ("a", "A"), [], [], None)


def _note(note_id, iid, created, updated, body="x"):
    return (note_id, iid, created, updated, ("a", "A"), False, body)


def test_quarantine_reasons(spark):
    issues = [
        _issue(1, "2021-01-01T00:00:00Z", "2021-01-02T00:00:00Z"),
        _issue(1, "2021-01-01T00:00:00Z", "2021-01-03T00:00:00+02:00"),     # latest version
        _issue(1, "2021-01-01T00:00:00Z", "2021-01-03T00:00:00+02:00"),     # exact copy
        _issue(2, "2021-01-01", "2021-01-02T00:00:00Z"),                     # date only: not an instant
        _issue(3, "2021-01-05T00:00:00Z", "2021-01-04T00:00:00Z", "2021-02-30"),
    ]
    notes = [
        _note(10, 1, "2021-01-01T00:00:00Z", "2021-01-01T00:00:00Z"),
        _note(10, 1, "2021-01-01T00:00:00Z", "2021-01-01T05:00:00Z", "edited"),
        _note(11, 99, "2021-01-01T00:00:00Z", "2021-01-01T00:00:00Z"),       # issue 99 does not exist
        _note(11, 99, "2021-01-01T00:00:00Z", "2021-01-01T00:00:00Z"),
    ]
    ri = spark.createDataFrame(issues, RAW_ISSUES)
    rn = spark.createDataFrame(notes, RAW_NOTES)
    q = quality.ingest_quarantine(ri, rn).collect()
    got = Counter((r.source, r.iid, r.note_id, r.updated_at, r.reason) for r in q)
    assert got == Counter({
        ("issues", 1, None, "2021-01-02T00:00:00Z", "superseded"): 1,
        ("issues", 1, None, "2021-01-03T00:00:00+02:00", "duplicate_row"): 1,
        ("issues", 2, None, "2021-01-02T00:00:00Z", "bad_timestamp"): 1,
        ("issues", 3, None, "2021-01-04T00:00:00Z", "bad_due_date"): 1,
        ("issues", 3, None, "2021-01-04T00:00:00Z", "updated_before_created"): 1,
        ("notes", 1, 10, "2021-01-01T00:00:00Z", "superseded"): 1,
        ("notes", 99, 11, "2021-01-01T00:00:00Z", "orphan_note"): 2,
        ("notes", 99, 11, "2021-01-01T00:00:00Z", "duplicate_row"): 1,
    })
    clean_i, clean_n = quality.clean_current(ri, rn)
    assert sorted(r.iid for r in clean_i.collect()) == [1]
    assert {r.note_id: r.body for r in clean_n.collect()} == {10: "edited"}


def test_a_missing_text_is_no_copy_of_an_empty_one(spark):
    at = "2021-01-01T00:00:00Z"
    texts = [(("a", None), "x"), ((None, "a"), "x"), (("a", ""), "x"), (("a", "x"), None), (None, "x"), ((None, None), "x"), (("a", None), "x")]
    notes = spark.createDataFrame([(1, 1, at, at, author, False, body) for author, body in texts], RAW_NOTES)
    issues = spark.createDataFrame([_issue(1, at, at)], RAW_ISSUES)
    assert [r.reason for r in quality.quarantine_notes(notes, issues).collect()] == ["duplicate_row"]


def test_clean_notes_take_orphans_from_the_quarantine(spark):
    """A note that moved to an unknown issue is out, one that moved to a known issue is in."""
    early, late = "2021-01-01T00:00:00Z", "2021-01-02T00:00:00Z"
    issues = spark.createDataFrame([_issue(1, early, early)], RAW_ISSUES)
    notes = spark.createDataFrame([_note(10, 1, early, early), _note(10, 99, early, late), _note(11, 99, early, early),
                                   _note(11, 1, early, late), _note(12, 1, early, early)], RAW_NOTES)
    for quarantine in (None, quality.ingest_quarantine(issues, notes)):
        assert sorted(r.note_id for r in quality.clean_current(issues, notes, quarantine)[1].collect()) == [11, 12]


def test_near_miss_commands(spark):
    issues = type_issues(spark.createDataFrame(
        [(1, "t", "opened", "2021-01-01T00:00:00Z", "2021-01-01T00:00:00Z", None, None, (0, 0),
          ("a", "A"), [], [], "/Summary: x\n  /projects 3\n/projects 3\nTime Saved: 2h\n/Contacts a")],
        RAW_ISSUES))
    notes = type_notes(spark.createDataFrame([], RAW_NOTES))
    rows = commands.near_miss_commands(issues, notes, builtin_command_defs(spark)).collect()
    assert sorted((r.line_no, r.tag) for r in rows) == [
        (1, "/summary"), (2, "/projects"), (4, "time saved"), (5, "/contacts?")]
