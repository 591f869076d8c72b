"""Study plans and stale grades against row-by-row versions of the same rules."""

from __future__ import annotations

import datetime
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from boletim import jobs
from boletim.operators.export import read_export
from boletim.plans import loads
from tests.helpers import assert_same_rows
from tests.replay_model import Replay, best_grade, items_of, parse, rows, text, to_id

SLOTS = ["P1", "P2", "P3", "P4", "SUB1", "SUB2", "T1", "T2", "T3", "T4"]
MAKEUPS = {"P1": "SUB1", "P2": "SUB1", "P3": "SUB2", "P4": "SUB2"}
ZERO, TEN = Decimal(0), Decimal(10)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


def date_of(value):
    for pattern, order in ((r"(\d{4})-(\d\d)-(\d\d)", (1, 2, 3)), (r"(\d\d)/(\d\d)/(\d{4})", (3, 2, 1))):
        m = re.fullmatch(pattern, value or "")
        if m:
            try:
                return datetime.date(*(int(m[i]) for i in order))
            except ValueError:
                return None
    return None


def raw_score(grades, weight):
    total = ZERO
    for s in SLOTS:
        if not s.startswith("SUB"):
            final = grades.get(s) or ZERO
            if s in MAKEUPS:
                final = max(final, grades.get(MAKEUPS[s]) or ZERO)
            total += final * (weight.get("w_" + s.lower()) or ZERO)
    return total


def expected_plan(folder, today):
    stored, courses, weights = defaultdict(list), defaultdict(list), defaultdict(list)
    for a in rows(folder, "assessments"):
        stored[a["student_id"], a["offering_id"]].append(a)
    for o in rows(folder, "offerings"):
        if o["course_code"] is not None:
            courses[o["student_id"], o["course_code"], o["course_name"]].append(o)
    for w in rows(folder, "weights"):
        weights[w["course_code"]].append(w)
    steps = defaultdict(list)
    for (student, code, name), sections in courses.items():
        grades, dates = {}, {}
        for o in sections:
            for a in stored[student, o["offering_id"]]:
                s = a["slot"]
                if a["grade"] is not None:
                    grades[s] = max(grades.get(s, a["grade"]), a["grade"])
                if o["enrollment_status"] == "Cursando" and s in SLOTS:
                    dates.setdefault(s, []).append(date_of(a["assessed_on"]))
        catalog = weights[code] or [{}]
        gap = Decimal(6) - min(raw_score(grades, w).quantize(Decimal("0.01"), ROUND_HALF_UP) for w in catalog)
        for s, found in dates.items():
            due = min((d for d in found if d), default=None)
            if gap <= 0 or s in grades or (due and due < today):
                continue
            gain = min(raw_score(grades | {s: TEN}, w) - raw_score(grades, w) for w in catalog)
            if gain > 0:
                steps[student].append((due is None, due or today, -gap, code.encode(), name is not None, (name or "").encode(), s, name, due, gain))
    return [
        (student, i + 1, step[3].decode(), step[7], step[6], step[8], float(-step[2]), float(step[9]))
        for student, found in steps.items()
        for i, step in enumerate(sorted(found, key=lambda f: f[:7]))
    ]


def test_study_plan_matches_rows(spark, folder):
    found = jobs.study_action_plan(spark, folder).collect()
    assert found and any(r.slot.startswith("SUB") for r in found)
    assert_same_rows(found, expected_plan(folder, datetime.date(2026, 10, 1)))


def test_stale_grades_match_replay(spark, folder):
    model = Replay(folder).run()
    lists, listed = {}, {}
    for d in rows(folder, "feed_documents"):
        ok, body = parse(d["body"])
        keys = [(to_id(text(i.get("IDTURMADISC")))[0], text(i.get("PROVA"))) for i in items_of(body)] if ok else []
        if keys:
            at = d["load_id"], d["received_at"], d["doc_id"]
            lists[d["student_id"]] = max(lists.get(d["student_id"], (at, keys)), (at, keys), key=lambda found: found[0])
        for k in keys:
            listed[d["student_id"], *k] = max(listed.get((d["student_id"], *k), 0), d["load_id"])
    running = {(o["student_id"], o["offering_id"]) for o in model.offerings.all() if o["enrollment_status"] == "Cursando"}
    expected = []
    for (student, section, slot), stored in model.assessments.by_key.items():
        if student in lists and (student, section) in running and (section, slot) not in lists[student][1]:
            shown = any(section == s for s, _ in lists[student][1])
            expected.append((student, section, slot, best_grade(stored), shown, listed.get((student, section, slot))))
    assert_same_rows(jobs.stale_grade_audit(spark, folder).collect(), expected)


def test_load_and_report_writes_what_it_returns(spark, sf_small, scratch_dir):
    found = jobs.load_and_report(spark, sf_small, scratch_dir)
    written = read_export(spark, f"{scratch_dir}/detail_report", schema=found.schema)
    assert_same_rows(written.collect(), found.collect())
    model = Replay(sf_small).run()
    assert {r.student_id for r in found.collect()} == {o["student_id"] for o in model.offerings.all() if o["course_code"] is not None}
    logged = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch_dir}/grade_changes/parts").count()
    assert logged == jobs.change_log_incremental(spark, sf_small).count()


def test_scanned_items_are_stored_by_column(spark):
    """Branches of a plan read single columns back, which a row-wise copy can't give."""
    body = '{"data": [{"IDTURMADISC": 1, "PROVA": "P1", "NOTA": 5}]}'  # made up for the test
    documents = spark.sql("SELECT 1L AS doc_id, 7L AS student_id, 61L AS load_id, current_timestamp() AS received_at").withColumn("body", F.lit(body))
    items = loads.load_writes(documents, None, materialise=True).items
    assert items.inputFiles() and [r.prova for r in items.select("prova").collect()] == ["P1"]
