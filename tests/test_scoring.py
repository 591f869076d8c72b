"""Scoring rules on hand-built gradebooks, and the summary against its SQL."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from boletim.operators import reports, scoring
from boletim.schema import ASSESSMENTS, OFFERINGS, WEIGHTS
from tests.helpers import assert_same_rows, duck

D = Decimal

# Weight profiles (P1 P2 P3 P4 T1 T2 T3 T4), invented for these cases.
PROFILES = {
    "A": "0.10 0.10 0.20 0.20 0.20 0.20 0 0",
    "B": "0.25 0.35 0 0 0.25 0.15 0 0",
    "D": "0.15 0.15 0.25 0.25 0.05 0.05 0.05 0.05",
    "F": "0.50 0.25 0 0 0.25 0 0 0",
}

# (case, profile, grades as (slot, grade, offering), summary status, detail status, score)
CASES = [
    ("G1", "D", [("P1", 4), ("P2", 5), ("P3", 6), ("P4", 7), ("T1", 8), ("T2", 9), ("T3", 10), ("T4", 2)], 6.05, "Aprovado", "Aprovado"),
    ("G2", "B", [("P1", 2), ("P2", 3), ("SUB1", 6), ("T1", 5), ("T2", 5)], 5.6, "Faltam 0.4 pts", "Faltam 0.4 pts"),
    ("G3", "B", [("P1", 9), ("P2", 3), ("SUB1", 5)], 4.0, "Faltam 2.0 pts", "Faltam 2.0 pts"),
    ("G4", "A", [("SUB2", 8)], 3.2, "Faltam 2.8 pts", "Faltam 2.8 pts"),
    ("G5", "B", [], 0.0, "Faltam 6.0 pts", "Faltam 6.0 pts"),
    ("G6", None, [("P1", 10)], 0.0, "Faltam 6.0 pts", "Faltam 6.0 pts"),
    ("G7", "B", [("P1", 6), ("P2", 6), ("T1", 6), ("T2", 6)], 6.0, "Aprovado", "Aprovado"),
    ("G8", "B", [("P1", 6), ("P2", 6), ("T1", 6), ("T2", "5.98")], 6.0, "Aprovado", "Aprovado"),
    ("G9", "F", [("P1", 6), ("P2", "4.5"), ("T1", 4)], 5.13, "Faltam 0.88 pts", "Faltam 0.87 pts"),
    ("G10", "B", [("p1", 10), ("PX", 10), ("P1 ", 10), ("T1", 4)], 1.0, "Faltam 5.0 pts", "Faltam 5.0 pts"),
    ("G12", "B", [("P1", -4), ("T1", -4)], -1.0, "Faltam 7.0 pts", "Faltam 7.0 pts"),
    ("G13", "B", [("P1", 40)], 10.0, "Aprovado", "Aprovado"),
]


def _book(spark):
    offerings, assessments, weights = [], [], []
    for i, (case, profile, grades, *_rest) in enumerate(CASES):
        student = 1000 + i
        code = f"C{case}"
        offerings.append((student, i, code, f"Course {case}", "A", "Cursando"))
        for slot, g in grades:
            assessments.append((student, i, 1, None, slot, None, D("10"), D(str(g)), None))
        if profile:
            weights.append((code, *[D(x) for x in PROFILES[profile].split()]))
    # G11: two sections of one course; the best P1 wins.
    offerings += [(2000, 100, "CG11", "Course G11", "A", "Cursando"), (2000, 101, "CG11", "Course G11", "B", "Cursando")]
    assessments += [(2000, 100, 1, None, "P1", None, None, D("8"), None), (2000, 101, 1, None, "P1", None, None, D("4"), None),
                    (2000, 101, 2, None, "T1", None, None, D("6"), None)]
    weights.append(("CG11", *[D(x) for x in PROFILES["B"].split()]))
    # A NULL code is not reported; a code under two names gives two rows.
    offerings += [(3000, 200, None, "No code", "A", "Cursando"), (3000, 201, "CX", "Name", "A", "Cursando"),
                  (3000, 202, "CX", "NAME ", "A", "Cursando")]
    return (spark.createDataFrame(offerings, OFFERINGS), spark.createDataFrame(assessments, ASSESSMENTS),
            spark.createDataFrame(weights, WEIGHTS))


def test_summary_and_detail_cases(spark):
    o, a, w = _book(spark)
    summary = {(r.student_id, r.course_code, r.course_name): r for r in reports.performance_summary(o, a, w).collect()}
    detail = {(r.student_id, r.course_code, r.course_name): r for r in reports.performance_detail(o, a, w).collect()}
    for i, (case, _p, _g, score, s_status, d_status) in enumerate(CASES):
        key = (1000 + i, f"C{case}", f"Course {case}")
        assert summary[key].score == pytest.approx(score), case
        assert summary[key].status == s_status, case
        assert detail[key].status == d_status, case
        assert summary[key].pass_mark == 6.0
    assert summary[(2000, "CG11", "Course G11")].score == pytest.approx(3.5)
    assert summary[(2000, "CG11", "Course G11")].status == "Faltam 2.5 pts"
    assert (3000, None, "No code") not in summary
    assert {(3000, "CX", "Name"), (3000, "CX", "NAME ")} <= set(summary)


def test_detail_shows_substituted_grades(spark):
    o, a, w = _book(spark)
    d = {r.course_code: r for r in reports.performance_detail(o, a, w).collect()}
    g2 = d["CG2"]
    assert (g2.p1, g2.p2, g2.t1, g2.t3) == (D("6"), D("6"), D("5"), D("0"))
    assert d["CG12"].p1 == D("0") and d["CG12"].t1 == D("-4")


def test_repeated_weight_code_repeats_row(spark):
    o, a, w = _book(spark)
    w2 = w.unionByName(w.where("course_code = 'CG7'"))
    rows = reports.performance_summary(o, a, w2).where("course_code = 'CG7'").collect()
    assert len(rows) == 2


def test_pivot_equals_join_then_pivot(spark, sf_mid):
    from boletim.sources.tables import GradebookTables

    t = GradebookTables(spark, sf_mid)
    fast = scoring.pivot_best_grade(t.offerings, t.assessments)
    plain = scoring.pivot_joined(scoring.join_assessments(t.offerings, t.assessments))
    assert_same_rows(fast.collect(), plain.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_summary_matches_sql(spark, data_root, folder):
    from boletim import jobs

    d = str(data_root / folder)
    got = jobs.performance_summary(spark, d).collect()
    exp = duck(d).execute(reports.PERFORMANCE_SUMMARY_SQL).fetchall()
    assert_same_rows(got, exp)


def test_weights_are_broadcast(spark, sf_small):
    from boletim import jobs

    plan = jobs.performance_summary(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
