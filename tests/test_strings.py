"""String vectors for time entries, durations, commands and duration labels."""

import pytest
from pyspark.sql import functions as F

from effortlens.functions.durations import duration_label, parse_duration
from effortlens.operators.commands import CommandDef, parse_commands
from effortlens.operators.entries import extract_time_entries
from effortlens.sources.exports import NOTES, builtin_command_defs
from effortlens.operators.commands import load_defs


def _notes(spark, bodies):
    rows = [(i, 1, None, None, "A", "a", True, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, NOTES)


def test_time_entry_matching(spark):
    bodies = [
        "added 1s of time spent at 2021-02-04",
        "subtracted 1s of time spent at 2021-02-04",
        "added 1w 2d 3h 1s of time spent at 2021-02-04",
        "2d of time spent",
        "added 2h of time spent",
        "added 1.5h of time spent",
        "added 1h of time spent at 2021-02-30",
        "added 1h of time spent\n",
        "added 1h of time spent\r\n",
        "added 1h of time spent\n\n",
        "Added 1h of time spent",
        "added 1h  of time spent",
        None,
        "added " + " ".join(["1h"] * 20000) + " of time spent",
    ]
    got = {r.note_id: r for r in extract_time_entries(_notes(spark, bodies)).collect()}
    assert (got[0].duration, got[0].direction, str(got[0].spent_date)) == ("1s", "added", "2021-02-04")
    assert got[1].direction == "subtracted"
    assert got[2].duration == "1w 2d 3h 1s"
    assert 3 not in got and 5 not in got and 8 not in got and 9 not in got and 10 not in got
    assert got[4].date_text is None and got[4].duration == "2h"
    assert got[6].date_text == "2021-02-30" and got[6].spent_date is None
    assert got[7].duration == "1h"
    assert got[11].duration == "1h "
    assert 12 not in got
    assert 13 in got


DURATIONS = [
    ("45m", 2700, None), ("1w 4d", 259200, None), ("7s", 7, None), ("3mo 2w 5h 9s", 2034009, None),
    (".25h", 900, None), ("1.5w", 216000, None), ("6h15m", 22500, None), ("15m 6h", 22500, None),
    ("3h.5m", 10830, None), ("9y", None, "bad_unit"), ("", None, "no_token"),
    ("all day", None, "no_token"), ("8h ", 28800, None), ("-3d", -86400, None),
    ("2 h", 7200, None), ("1h30", 3600, None), ("1,5h", 18000, None), ("4.1h", 14759, None),
    ("2 months", 1152000, None), ("1W", None, "bad_unit"), ("2 days", None, "bad_unit"),
    ("1h 1h", 7200, None), ("1mo1m", 576060, None), ("999999999mo 1s", 575999999424001, None), ("1h\n", 3600, None),
    ("5ms", None, "bad_number"), ("5ds", None, "bad_number"), ("1.2.3h", None, "bad_number"),
]


def test_durations(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DURATIONS], "t string")
    got = df.select("t", parse_duration(F.col("t")).alias("p")).select("t", "p.seconds", "p.error").collect()
    assert [(r.t, r.seconds, r.error) for r in got] == DURATIONS


def test_subtracted_direction(spark):
    df = spark.createDataFrame([("1h", "subtracted"), ("4.1h", "subtracted")], "t string, d string")
    got = [r.s for r in df.select(parse_duration(F.col("t"), F.col("d"))["seconds"].alias("s")).collect()]
    assert got == [-3600, -14759]


def test_duration_labels(spark):
    cases = [(9, None, "9s"), (185, None, "3m5s"), (7384, None, "2h3m4s"), (1159384, None, "2mo2h3m4s"),
             (7384, 3600, "2h"), (1159384, 3600, "2mo2h"), (0, None, ""), (-5, None, ""), (None, None, None)]
    df = spark.createDataFrame([(s,) for s, _, _ in cases], "s bigint")
    plain = [r[0] for r in df.select(duration_label(F.col("s"))).collect()]
    hourly = [r[0] for r in df.select(duration_label(F.col("s"), 3600)).collect()]
    for (s, rounding, want), p, h in zip(cases, plain, hourly):
        assert (h if rounding else p) == want, (s, rounding)


def _commands(spark, texts, defs=None):
    rows = [(1, i, t, None, None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "iid bigint, note_id bigint, text string, created_at timestamp_ntz, "
                                     "time_local timestamp_ntz")
    defs = defs or load_defs(builtin_command_defs(spark))
    out = parse_commands(df, defs)
    return [(r.note_id, r.name, r.int_value, r.str_value, r.item_no, r.ok)
            for r in out.orderBy("note_id", "line_no", "position", "item_no").collect()]


def test_kpi_commands(spark):
    texts = ["/timesaved 3h", "/timesaved: 2d", "/Timesaved 1h", "/projects: 12", " /projects 3",
             "/publications: several", "thanks\n/software 2\n/outputs 6\r", "no command"]
    got = _commands(spark, texts)
    assert [(n, name, v) for n, name, v, _, _, good in got if good] == [
        (0, "timesaved", 10800), (1, "timesaved", 57600), (3, "projects", 12), (6, "software", 2), (6, "outputs", 6)]
    assert [g[0] for g in got if not g[5]] == [5]


def test_pattern_tag_with_a_group_of_its_own(spark):
    got = _commands(spark, ["/hours 5", "/hr 7"], [CommandDef(1, "hours", "int", "/(hour|hr)s?", True, "custom")])
    assert [(n, v) for n, _, v, _, _, good in got if good] == [(0, 5), (1, 7)]


def test_list_commands(spark):
    got = _commands(spark, ["/contact a@example.org,", "/contacts a,  b", "/supervisor x", "/summary:  Hi there "])
    assert [(n, s, i) for n, name, _, s, i, _ in got if name == "contact"] == \
        [(0, "a@example.org", 1), (0, "", 2), (1, "a", 1), (1, "b", 2)]
    assert [(n, s) for n, name, _, s, _, _ in got if name == "supervisor"] == [(2, "x")]
    assert [(n, s) for n, name, _, s, _, _ in got if name == "summary"] == [(3, "Hi there")]


def test_overlapping_custom_tags(spark):
    defs = load_defs(builtin_command_defs(spark)) + [
        CommandDef(15, "training_time", "time", "/timesaved-training", False, "custom")]
    got = _commands(spark, ["/timesaved-training 2h"], defs)
    names = {(name, v, ok) for _, name, v, _, _, ok in got}
    assert ("training_time", 7200, True) in names
    # The built-in '/timesaved' tag matches too, but its value '-training 2h' starts
    # with the token '-tr', which has no known unit, so it fails.
    assert ("timesaved", None, False) in names


def test_ignore_case_commands(spark):
    from effortlens.operators.commands import command_lines, typed_commands
    rows = [(1, i, t, None, None) for i, t in enumerate(["/Timesaved 2d", "/Timesaved 1h 3m 1s", "/tiMesaVEd: 1W"])]
    df = spark.createDataFrame(rows, "iid bigint, note_id bigint, text string, created_at timestamp_ntz, "
                                     "time_local timestamp_ntz")
    defs = load_defs(builtin_command_defs(spark))
    got = typed_commands(command_lines(df, defs, ignore_case=True), ignore_case=True) \
        .filter("ok").orderBy("note_id").collect()
    assert [(r.name, r.int_value) for r in got] == [("timesaved", 57600), ("timesaved", 3781), ("timesaved", 144000)]
    assert parse_commands(df, defs).filter("ok").count() == 0
