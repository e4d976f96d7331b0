"""Jobs without reference SQL, checked against plain-Python versions on real rows."""

import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from effortlens.operators import ledger
from effortlens.operators.entries import annotate_entries
from effortlens.sources.exports import Exports


@pytest.fixture(scope="module")
def small(spark, small_dir):
    return Exports(spark, small_dir)


def test_reset_impact_by_walking_each_issue(small):
    rows = annotate_entries(small.notes.join(small.issues.select("iid"), "iid", "left_semi")) \
        .select("iid", "note_id", "created_at", "body", "valid", "seconds").collect()
    per_issue = defaultdict(list)
    for r in rows:
        per_issue[r.iid].append(r)
    want = {}
    for iid, notes in per_issue.items():
        pending = []
        for n in sorted(notes, key=lambda n: (n.created_at, n.note_id)):
            if n.body == "removed time spent":
                want[n.note_id] = (len(pending), sum(pending))
                pending = []
            elif n.valid:
                pending.append(n.seconds)
    got = {r.note_id: (r.cancelled_entries, r.cancelled_s)
           for r in ledger.reset_impact(small.notes, small.issues).collect()}
    assert got == want and len(want) > 0


def test_ledger_independent_of_partitioning(spark, small):
    a = ledger.time_ledger(small.notes, small.issues)
    b = ledger.time_ledger(small.notes.repartition(3, "note_id"), small.issues.repartition(5))
    assert sorted(a.collect()) == sorted(b.collect())


def test_effort_model_beats_mean_on_held_out(spark, mid_dir):
    from effortlens.operators import model
    x = Exports(spark, mid_dir)
    feats = model.effort_features(x.issues, x.notes, ledger.time_ledger(x.notes, x.issues)) \
        .filter(F.col("state") == "closed").cache()
    train, test = feats.randomSplit([0.8, 0.2], seed=11)
    fitted = model.effort_pipeline(max_iter=30).fit(train)
    mean = train.agg(F.avg("total_hours")).first()[0]
    scored = fitted.transform(test)
    mae = scored.agg(F.avg(F.abs(F.col("predicted_hours") - F.col("total_hours")))).first()[0]
    base = test.agg(F.avg(F.abs(F.lit(mean) - F.col("total_hours")))).first()[0]
    assert mae < base
