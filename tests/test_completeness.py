"""Checks of missing feeds, weights and outcomes against a row-at-a-time replay."""

from __future__ import annotations

import collections

import pytest

from boletim import jobs
from boletim.plans.loads import weight_versions
from tests.helpers import assert_same_rows
from tests.replay_model import Replay, items_of, min_scores, parse, rows, summary_rows

LOADS = range(61, 121)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_student_feed_coverage(spark, folder):
    received = collections.defaultdict(lambda: [0, 0, 0])
    students = {o["student_id"] for o in rows(folder, "offerings")}
    for d in rows(folder, "feed_documents"):
        students.add(d["student_id"])
        ok, doc = parse(d["body"])
        counts = received[d["student_id"], d["load_id"]]
        counts[0] += 1
        counts[1] += ok
        counts[2] += len(items_of(doc)) if ok else 0
    expected = []
    for s in students - {None}:
        last = None
        for load in LOADS:
            docs, valid, items = received[s, load]
            last = load if items else last
            expected.append((s, load, docs, valid, items, valid > 0, last))
    assert_same_rows(jobs.student_feed_coverage(spark, folder).collect(), expected)


def test_course_weight_coverage(spark, folder):
    versions = {ln["load_id"] for ln in rows(folder, "weight_lines")}
    replay, version, expected = Replay(folder), 60, []
    for load in LOADS:
        replay.apply(load)
        version = load if load in versions else version
        known = {w["course_code"] for w in replay.weights}
        taken = collections.defaultdict(list)
        for o in replay.offerings.all():
            if o["course_code"] is not None and o["course_code"] not in known:
                taken[o["course_code"]].append(o["student_id"])
        expected += [(load, code, version, len(set(who) - {None}), len(who)) for code, who in taken.items()]
    assert_same_rows(jobs.course_weight_coverage(spark, folder).collect(), expected)


def test_official_outcome_check(spark, folder):
    assessments, weights = rows(folder, "assessments"), rows(folder, "weights")
    codes = {w["course_code"] for w in weights}
    past = [o for o in rows(folder, "offerings") if o["enrollment_status"] in ("Aprovado", "Reprovado") and o["course_code"] is not None]
    scores = min_scores(summary_rows([o | {"course_name": o["offering_id"]} for o in past], assessments, weights))
    expected = set()
    for o in past:
        score = scores[o["student_id"], o["course_code"], o["offering_id"]]
        if (o["enrollment_status"] == "Aprovado") != (score >= 6):
            expected.add((o["student_id"], o["offering_id"], o["course_code"], o["enrollment_status"], score, o["course_code"] in codes))
    assert_same_rows(jobs.official_outcome_check(spark, folder).collect(), expected)
