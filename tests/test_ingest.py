"""Load replay: Spark plans against the row-at-a-time replay model."""

from __future__ import annotations

import pytest

from boletim import jobs
from boletim.operators import merge
from boletim.plans import ingest as ingest_plan
from boletim.plans import loads as loads_plan
from boletim.plans.store import SnapshotStore
from boletim.session import fs_write_text
from boletim.sources.tables import GradebookTables
from tests.helpers import assert_same_rows
from tests.replay_model import Replay

ACOLS = ("student_id", "offering_id", "assessment_id", "course_name", "slot", "stage", "max_grade", "grade", "assessed_on")
OCOLS = ("student_id", "offering_id", "course_code", "course_name", "section_code", "enrollment_status")


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def replayed(folder):
    return Replay(folder).run()


def test_ingest_loads_matches_replay(spark, folder, replayed):
    got = jobs.ingest_loads(spark, folder).collect()
    exp = [tuple(r[c] for c in ACOLS) for r in replayed.assessments.all()]
    assert_same_rows(got, exp)


def test_offerings_all_loads_matches_replay(spark, folder, replayed):
    got = jobs.upsert_offerings_all_loads(spark, folder).collect()
    exp = [tuple(r[c] for c in OCOLS) for r in replayed.offerings.all()]
    assert_same_rows(got, exp)


def test_refresh_weights_matches_replay(spark, folder, replayed):
    got = jobs.refresh_weights(spark, folder).collect()
    cols = ("course_code", "w_p1", "w_p2", "w_p3", "w_p4", "w_t1", "w_t2", "w_t3", "w_t4")
    exp = [tuple(r[c] for c in cols) for r in replayed.weights]
    assert_same_rows(got, exp)


def test_single_load_upserts(spark, folder):
    from tests.replay_model import Replay as R

    rp = R(folder)
    first = rp.loads[0]
    rp.lines = {}
    rp.apply(first)
    got_o = jobs.upsert_offerings(spark, folder).collect()
    assert_same_rows(got_o, [tuple(r[c] for c in OCOLS) for r in rp.offerings.all()])
    got_a = jobs.upsert_assessments(spark, folder).collect()
    assert_same_rows(got_a, [tuple(r[c] for c in ACOLS) for r in rp.assessments.all()])


def test_apply_overrides_alone(spark, folder):
    from tests.replay_model import Replay as R, assessment_from_line, rows as table_rows

    rp = R(folder)
    for ln in sorted(table_rows(folder, "override_lines"), key=lambda r: (r["load_id"], r["student_id"], r["line_no"])):
        row, good = assessment_from_line(ln)
        if good:
            rp.assessments.put(row)
    assert_same_rows(jobs.apply_overrides(spark, folder).collect(), [tuple(r[c] for c in ACOLS) for r in rp.assessments.all()])


def test_grade_change_log_first_load(spark, folder):
    import datetime

    from tests.replay_model import Replay as R, best_grade, rows as table_rows

    rp = R(folder)
    before = {k: best_grade(v) for k, v in rp.assessments.by_key.items()}
    first = rp.loads[0]
    rp.apply(first)
    last = {}
    for r in table_rows(folder, "grade_changes"):
        last[r["student_id"]] = max(last.get(r["student_id"], 0), r["change_id"])
    changed = []
    for k, v in rp.assessments.by_key.items():
        g = best_grade(v)
        if g is not None and (k not in before or before[k] != g):
            changed.append((k, v[0]["assessment_id"], g))
    changed.sort(key=lambda c: (c[0][0], c[0][1], c[0][2].encode()))
    at = datetime.datetime(2026, 8, 3, 2, 0) + datetime.timedelta(days=first - 1)
    expected, counter = [], dict(last)
    for (sid, oid, slot), aid, g in changed:
        counter[sid] = counter.get(sid, 0) + 1
        expected.append((counter[sid], sid, oid, aid, slot, g, at))
    assert_same_rows(jobs.grade_change_log(spark, folder).collect(), expected)


def test_stopped_run_keeps_its_finished_loads(spark, odd_dir, scratch_dir, monkeypatch):
    """A run that dies while it writes load 76 keeps the loads before it, each
    with its snapshot; the next run goes on from there."""
    raw = ingest_plan.raw_loads(GradebookTables(spark, odd_dir))
    store = ingest_plan.open_store(spark, f"{scratch_dir}/store", odd_dir, raw.load_ids()[0] - 1)
    finish = SnapshotStore.finish_load

    def dying(self, run, load):
        if load == 76:
            self.read("offerings").write.parquet(self._snapshot(load, run, "offerings"))
            raise KeyboardInterrupt
        finish(self, run, load)

    monkeypatch.setattr(SnapshotStore, "finish_load", dying)
    with pytest.raises(KeyboardInterrupt):
        ingest_plan.ingest(store, raw)
    monkeypatch.undo()
    assert store.finished_loads() == [load for load in raw.load_ids() if load <= 75]
    model = Replay(odd_dir)
    for load in model.loads:
        model.apply(load)
        if load in (61, 75):
            assert_same_rows(store.read("assessments", load).collect(), [tuple(r[c] for c in ACOLS) for r in model.assessments.all()])
            assert_same_rows(store.read("offerings", load).collect(), [tuple(r[c] for c in OCOLS) for r in model.offerings.all()])
    applied = ingest_plan.ingest(store, raw)
    assert applied == [load for load in raw.load_ids() if load > 75] and ingest_plan.ingest(store, raw) == []
    assert_same_rows(store.read("assessments").collect(), [tuple(r[c] for c in ACOLS) for r in model.assessments.all()])
    assert_same_rows(store.read("weights").collect(), jobs.refresh_weights(spark, odd_dir).collect())


def test_rows_know_after_how_many_loads_they_are_replaced(spark):
    """So that a snapshot needs no join with the keys that its load writes."""
    changes = spark.createDataFrame(
        [(1, 10, 61), (1, 10, 65), (1, 10, 66), (2, 10, 65), (3, None, 61), (3, None, 65)], "student_id long, offering_id long, load_id long"
    )
    key, loads = ("student_id", "offering_id"), [61, 65, 66]
    assert_same_rows(
        merge.with_lives(changes, key, loads).collect(),
        [(1, 10, 61, 1), (1, 10, 65, 1), (1, 10, 66, None), (2, 10, 65, None), (3, None, 61, None), (3, None, 65, None)],
    )
    stored = spark.createDataFrame([(1, 10), (2, 10), (2, 10), (3, None), (4, 10)], "student_id long, offering_id long")
    assert_same_rows(merge.with_stored_lives(stored, changes, key, loads).collect(), [(1, 10, 1), (2, 10, 2), (2, 10, 2), (3, None, None), (4, 10, None)])


def test_written_keys_are_not_broadcast(spark, odd_dir, capsys):
    """They grow with the loads, so even a few of them take part in a shuffled join."""
    t = GradebookTables(spark, odd_dir)
    writes = loads_plan.load_writes(t.feed_documents, t.override_lines)
    writes.override_rows.explain()
    merge.with_stored_lives(t.offerings, writes.offerings, loads_plan.OFFERING_KEY, [61, 62]).explain()
    shown = capsys.readouterr().out
    assert shown.count("SortMergeJoin") == 2 and "Broadcast" not in shown


def test_snapshots_hold_only_what_their_load_changed(spark, odd_dir, scratch_dir):
    raw = ingest_plan.raw_loads(GradebookTables(spark, odd_dir))
    first, second = raw.load_ids()[:2]
    store = ingest_plan.open_store(spark, f"{scratch_dir}/store", odd_dir, first - 1)
    ingest_plan.ingest(store, raw, upto=second)
    changes = loads_plan.load_changes(loads_plan.load_writes(raw.feed_documents, None).offerings, loads_plan.OFFERING_KEY)
    for load in (first, second):
        held = spark.read.parquet(store._snapshot(load, store._run_of(load), "offerings")).select(*OCOLS)
        assert_same_rows(held.collect(), changes.where(changes["load_id"] == load).select(*OCOLS).collect())


def test_stores_with_whole_snapshots_are_read(spark, odd_dir, scratch_dir):
    store = SnapshotStore(spark, f"{scratch_dir}/store").initialise(odd_dir, 60)
    offerings = store.read("offerings")
    for load, rows in ((61, offerings), (62, offerings.limit(3))):
        rows.write.parquet(store._snapshot(load, "older", "offerings"))
        fs_write_text(spark, store._marker(load), "older")
    assert store.read("offerings").count() == 3 and store.read("offerings", 61).count() == offerings.count() > 3
