"""Histories over loads against the row-at-a-time replay model."""

from __future__ import annotations

import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from boletim import jobs
from boletim.plans import asof, ingest, refresh
from boletim.sources.tables import GradebookTables
from tests.helpers import assert_same_rows
from tests.replay_model import Replay, best_grade, min_scores, rows, summary_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def _grades(table):
    return {k: best_grade(v) for k, v in table.by_key.items()}


@pytest.fixture(scope="module")
def timeline(folder):
    """Per load: the replay state's key grades, offerings, assessments and weights."""
    rp = Replay(folder)
    base_load = rp.loads[0] - 1
    states = {base_load: (_grades(rp.assessments), rp.offerings.all(), rp.assessments.all(), list(rp.weights), {k: v[0] for k, v in rp.assessments.by_key.items()})}

    def each(load, r):
        states[load] = (_grades(r.assessments), r.offerings.all(), r.assessments.all(), list(r.weights), {k: v[0] for k, v in r.assessments.by_key.items()})

    rp.run(each=each)
    return rp, base_load, states


def test_change_log_incremental(spark, folder, timeline):
    rp, base_load, states = timeline
    last_id = {}
    for r in rows(folder, "grade_changes"):
        last_id[r["student_id"]] = max(last_id.get(r["student_id"], 0), r["change_id"])
    changes = []
    loads = sorted(states)
    for prev, cur in zip(loads, loads[1:]):
        before, after = states[prev][0], states[cur][0]
        for k, g in after.items():
            if g is not None and (k not in before or before[k] != g):
                changes.append((cur, k, states[cur][4][k]["assessment_id"], g))
    changes.sort(key=lambda c: (c[1][0], c[0], c[1][1], c[1][2].encode()))
    expected = []
    counter = dict(last_id)
    for load, (sid, oid, slot), aid, g in changes:
        counter[sid] = counter.get(sid, 0) + 1
        expected.append((counter[sid], sid, oid, aid, slot, g, load))
    got = jobs.change_log_incremental(spark, folder).collect()
    assert_same_rows(got, expected)


def test_assessment_history(spark, folder, timeline):
    _rp, base_load, states = timeline
    loads = sorted(states)
    keys = set()
    for s in states.values():
        keys |= set(s[0])
    expected = []
    for k in keys:
        runs = []
        for load in loads:
            if k not in states[load][0]:
                continue
            g = states[load][0][k]
            if not runs or runs[-1][1] != g:
                runs.append([load, g])
        for i, (start, g) in enumerate(runs):
            end = runs[i + 1][0] if i + 1 < len(runs) else None
            expected.append((*k, g, start, end))
    got = jobs.assessment_history(spark, folder).collect()
    assert_same_rows(got, expected)


def test_point_in_time_summary(spark, folder, timeline):
    _rp, _base, states = timeline
    load = max(l for l in states if l <= jobs.POINT_IN_TIME_LOAD)
    _g, offerings, assessments, weights, _ = states[load]
    assert_same_rows(jobs.point_in_time_summary(spark, folder).collect(), summary_rows(offerings, assessments, weights))


def _final_summary(states):
    _g, offerings, assessments, weights, _ = states[max(states)]
    return summary_rows(offerings, assessments, weights)


def test_incremental_summary_refresh(spark, folder, timeline):
    assert_same_rows(jobs.incremental_summary_refresh(spark, folder).collect(), _final_summary(timeline[2]))


def test_a_second_refresh_applies_only_new_loads(spark, odd_dir, scratch_dir):
    tables = GradebookTables(spark, odd_dir)
    raw = ingest.raw_loads(tables)
    base_load = raw.load_ids()[0] - 1
    refresh.write_refresh(spark, scratch_dir, asof.loaded_term(tables, raw.restrict(base_load, 90), base_load))
    assert refresh.last_applied(spark, scratch_dir) == 90
    found = jobs.incremental_summary_refresh(spark, odd_dir, scratch_dir).collect()
    model = Replay(odd_dir).run()
    assert_same_rows(found, summary_rows(model.offerings.all(), model.assessments.all(), model.weights))
    runs = [{int(f.name[8:]) for f in run.glob("summary/load_id=*")} for run in Path(scratch_dir, "runs").iterdir()]
    assert sorted((min(loads) > 90, max(loads) > 90) for loads in runs) == [(False, False), (True, True)]


def test_status_flips(spark, folder, timeline):
    _rp, base, states = timeline
    before = min_scores(summary_rows(*states[base][1:4]))
    after = min_scores(summary_rows(*states[max(states)][1:4]))
    expected = []
    for k in set(before) | set(after):
        b, a = before.get(k), after.get(k)
        pb = None if b is None else b >= 6
        pa = None if a is None else a >= 6
        if pb != pa:
            expected.append((*k, b, a, pb, pa))
    assert_same_rows(jobs.status_flips_between_snapshots(spark, folder).collect(), expected)


def test_score_trajectory(spark, folder, timeline):
    _rp, base, states = timeline
    expected = []
    previous = {}
    for load in sorted(states):
        current = min_scores(summary_rows(*states[load][1:4]))
        for k, s in current.items():
            if load == base or k not in previous or previous[k] != s:
                expected.append((*k, load, s))
        previous = current
    assert_same_rows(jobs.score_trajectory(spark, folder).collect(), expected)


def test_override_survival(spark, folder, timeline):
    rp, _base, states = timeline
    final = states[max(states)][0]
    writes = rp.writes
    expected = {}
    for i, (load, kind, key, grade, origin) in enumerate(writes):
        if kind != "override" or any(x is None for x in key):
            continue
        later = any(w[2] == key for w in writes[i + 1:])
        expected[origin] = (origin[0], origin[1], origin[2], key[1], key[2], grade, final.get(key), not later)
    got = jobs.override_survival(spark, folder).collect()
    assert_same_rows(got, list(expected.values()))
