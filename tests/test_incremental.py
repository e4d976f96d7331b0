"""Streams, incremental refresh, merges and round trips end in the batch result."""

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from effortlens.operators import commands, ledger
from effortlens.sources import snapshot
from effortlens.sources.exports import RAW_NOTES, builtin_command_defs, current_notes, type_notes
from effortlens.streaming.notes_stream import (activity_rows,
                                               kpi_rows, kpi_texts,
                                               run_notes_stream)
from effortlens.operators.insights import unit_month_hours
from tests.scenario import NOTES, scenario
from tests.oracle_compare import normalized

PERSON = pa.struct([("username", pa.string()), ("name", pa.string())])
ARROW_NOTES = pa.schema([("note_id", pa.int64()), ("iid", pa.int64()), ("created_at", pa.string()),
                         ("updated_at", pa.string()), ("author", PERSON), ("system", pa.bool_()),
                         ("body", pa.string())])


def _write(folder, name, rows):
    recs = [dict(zip(ARROW_NOTES.names, r)) for r in rows]
    for r in recs:
        r["author"] = dict(zip(["username", "name"], r["author"]))
    pq.write_table(pa.Table.from_pylist(recs, schema=ARROW_NOTES), f"{folder}/{name}.parquet")


by_id = {n[0]: n for n in NOTES}
# Made-up later versions: note 203 is edited, and a reset on issue 2 arrives late.
EDITED_203 = (203, 2, "2021-03-06T10:00:00Z", "2021-03-07T10:00:00Z", ("bo", "Bo"), False, "time saved: 3d")
LATE_RESET = (204, 2, "2021-03-05T12:00:00Z", "2021-03-05T12:00:00Z", ("bo", "Bo"), True, "removed time spent")

FILES = [
    [by_id[i] for i in (101, 103, 104, 201, 202, 203)],      # entries before their reset
    [by_id[i] for i in (102, 105, 106, 301, 302)] + [by_id[103]],   # the reset, and an exact copy
    [EDITED_203],
]
LAST_FILE = [LATE_RESET, by_id[201]]


def _all_notes(spark, files):
    rows = [r for f in files for r in f]
    return current_notes(type_notes(spark.createDataFrame(rows, RAW_NOTES)))


def _same(a, b):
    assert normalized(a.collect()) == normalized(b.select(*a.columns).collect())


def test_waiting_files_are_worked_off_together(spark):
    issues, _ = scenario(spark)
    watched = tempfile.mkdtemp(prefix="notes-in-")
    for i, rows in enumerate(FILES):
        _write(watched, f"part-{i}", rows)
    derived = []

    def derive(notes, issues):
        derived.append(notes)
        return notes.select("iid", "note_id")

    found = run_notes_stream(spark, watched, issues, tempfile.mkdtemp(prefix="stream-state-"), derive)
    assert len(derived) == 1 and found.count() == len({r[0] for f in FILES for r in f})


def test_kpi_streams_compare_only_texts_that_hold_a_kpi(spark):
    issues, _ = scenario(spark)
    defs = builtin_command_defs(spark)
    watched = tempfile.mkdtemp(prefix="notes-in-")
    for i, rows in enumerate(FILES):
        _write(watched, f"part-{i}", rows)
    bodies, kpis = [], kpi_rows(defs)

    def derive(notes, issues):
        bodies.extend(r.body for r in notes.select("body").collect())
        return kpis(notes, issues)

    found = run_notes_stream(spark, watched, issues, tempfile.mkdtemp(prefix="stream-state-"), derive, kpi_texts(defs))
    want = commands.kpi_facts(issues, _all_notes(spark, FILES), defs).filter("note_id is not null")
    _same(found.select(*want.columns), want)
    assert None in bodies and not any((b or "").startswith("added ") for b in bodies)


def test_snapshot_roundtrips(spark):
    issues, notes = scenario(spark)
    defs = builtin_command_defs(spark)
    led = ledger.time_ledger(notes, issues)
    kpis = commands.kpi_facts(issues, notes, defs).join(notes.select("note_id", "created_at"), "note_id", "left")
    md = commands.metadata_facts(issues, notes, defs).join(notes.select("note_id", "created_at"), "note_id", "left")
    snap = snapshot.project_snapshot(issues, led, kpis, md)
    folder = tempfile.mkdtemp(prefix="snap-")
    snapshot.write_snapshot(snap, f"{folder}/p")
    snapshot.write_snapshot_json(snap, f"{folder}/j")
    back = snapshot.read_snapshot(spark, f"{folder}/p")
    back_json = snapshot.read_snapshot_json(spark, f"{folder}/j")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, back_json.collect())) == \
        sorted(map(repr, snap.collect()))
    flat = snapshot.snapshot_tables(back)
    _same(flat["ledger"], led)
    _same(flat["kpis"], kpis.drop("time_kpi", "created_at"))
    assert back.filter("iid = 4").first().time_entries == []
