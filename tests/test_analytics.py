"""Sketches, samples, models, graph components and streams, each against a
brute-force computation or its batch counterpart."""

from __future__ import annotations

import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from boletim import jobs
from boletim.operators import approx, course_stats, models
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def summary_rows(spark, data_root):
    return jobs.performance_summary(spark, str(data_root / "sf0.01")).collect()


def test_quantile_ranks_within_one_percent(spark, sf_mid, summary_rows):
    scores = collections.defaultdict(list)
    for r in summary_rows:
        scores[r.course_code].append(r.score)
    for r in jobs.approx_score_quantiles(spark, sf_mid).collect():
        xs = scores[r.course_code]
        n = len(xs)
        assert r.n_rows == n
        for p, q in ((0.5, r.q50), (0.9, r.q90)):
            assert sum(x < q for x in xs) / n <= p + 0.01
            assert sum(x <= q for x in xs) / n >= p - 0.01


def test_distinct_students_close(spark, sf_mid):
    import pyarrow.parquet as pq

    exact = collections.defaultdict(set)
    for r in pq.read_table(f"{sf_mid}/offerings.parquet").to_pylist():
        if r["course_code"] is not None:
            exact[r["course_code"]].add(r["student_id"])
    for r in jobs.approx_distinct_students_per_course(spark, sf_mid).collect():
        n = len(exact[r.course_code])
        assert abs(r.approx_students - n) <= 0.05 * n
        if n <= 100:
            assert r.approx_students == n


def test_frequent_failed_courses(spark, sf_mid, summary_rows):
    failing = collections.Counter(r.course_code for r in summary_rows if r.status != "Aprovado")
    n = sum(failing.values())
    got = {r.course_code: r.approx_failing for r in jobs.approx_frequent_failed_courses(spark, sf_mid).collect()}
    for code, c in failing.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.005 * n:
            assert code not in got
    for code, c in got.items():
        assert abs(c - failing[code]) <= 0.005 * n


def test_stratified_sample_sizes_and_seed(spark, sf_mid, summary_rows):
    summary = jobs.performance_summary(spark, sf_mid)
    a = approx.stratified_audit_sample(summary, seed=11).collect()
    b = approx.stratified_audit_sample(summary, seed=11).collect()
    c = approx.stratified_audit_sample(summary, seed=12).collect()
    assert_same_rows(a, b)
    assert collections.Counter(map(tuple, a)) != collections.Counter(map(tuple, c))
    sizes = collections.Counter(r.course_code for r in summary_rows)
    got = collections.Counter(r.course_code for r in a)
    for code, n in sizes.items():
        assert got[code] == max(1, math.floor(0.05 * n + 0.5))
    pool = collections.Counter(map(tuple, summary_rows))
    assert not (collections.Counter(map(tuple, a)) - pool)


def test_ability_difficulty_matches_least_squares(spark, sf_small):
    import pyarrow.parquet as pq

    t = jobs._tables(spark, sf_small)
    rows = models.graded_rows(t.offerings, t.assessments).collect()
    students = sorted({r.student_id for r in rows})
    codes = sorted({r.course_code for r in rows})
    si = {s: i for i, s in enumerate(students)}
    ci = {c: i for i, c in enumerate(codes)}
    a = np.zeros((len(rows), len(students) + len(codes)))
    y = np.array([r.grade for r in rows])
    for k, r in enumerate(rows):
        a[k, si[r.student_id]] = 1
        a[k, len(students) + ci[r.course_code]] = 1
    sol = np.linalg.lstsq(a, y, rcond=None)[0]
    fitted = a @ sol
    got = {(r.entity, r.entity_key): r.estimate for r in jobs.ability_difficulty_fit(spark, sf_small).collect()}
    ours = np.array([got[("student", str(r.student_id))] + got[("course", r.course_code)] for r in rows])
    assert np.max(np.abs(ours - fitted)) < 1e-6


def test_difficulties_average_zero_in_each_connected_group(spark):
    # Students 1 and 2 tie A to B; student 3 alone took C and D; E stands alone.
    taken = {(1, "A"): 8.0, (1, "B"): 5.0, (2, "A"): 6.0, (2, "B"): 3.0, (3, "C"): 9.0, (3, "D"): 2.0, (4, "E"): 7.0}
    offerings = spark.createDataFrame(
        [(s, i, c) for i, (s, c) in enumerate(taken)], "student_id bigint, offering_id bigint, course_code string"
    )
    assessments = spark.createDataFrame(
        [(s, i, "P1", g) for i, ((s, _), g) in enumerate(taken.items())],
        "student_id bigint, offering_id bigint, slot string, grade double",
    )
    got = {r.entity_key: r.estimate for r in models.ability_difficulty_fit(offerings, assessments).collect()}
    expected = {"A": 1.5, "B": -1.5, "C": 3.5, "D": -3.5, "E": 0.0, "1": 6.5, "2": 4.5, "3": 5.5, "4": 7.0}
    assert got == pytest.approx(expected, abs=1e-6)
    assert models.ability_difficulty_fit(offerings.limit(0), assessments).count() == 0


def test_components_match_union_find(spark, sf_mid):
    import pyarrow.parquet as pq

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_student = collections.defaultdict(set)
    for r in pq.read_table(f"{sf_mid}/offerings.parquet").to_pylist():
        if r["enrollment_status"] == "Cursando" and r["offering_id"] is not None:
            by_student[r["student_id"]].add(r["offering_id"])
            find(r["offering_id"])
    for secs in by_student.values():
        secs = sorted(secs)
        for s in secs[1:]:
            parent[find(s)] = find(secs[0])
    groups = collections.defaultdict(set)
    for s in parent:
        groups[find(s)].add(s)
    students = collections.defaultdict(set)
    for st, secs in by_student.items():
        for s in secs:
            students[find(s)].add(st)
    expected = []
    for root, secs in groups.items():
        for s in secs:
            expected.append((s, min(secs), len(secs), len(students[root])))
    assert_same_rows(jobs.co_enrollment_components(spark, sf_mid).collect(), expected)


def test_pass_model_auc(spark, sf_mid):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    t = jobs._tables(spark, sf_mid)
    feats = models.offering_features(t.offerings, t.assessments, t.weights)
    past = feats.where(F.col("enrollment_status").isin("Aprovado", "Reprovado")).withColumn(
        "label", (F.col("enrollment_status") == "Aprovado").cast("double")
    )
    assembler, model = models.fit_pass_model(past.where(F.col("student_id") % 2 == 0))
    scored = model.transform(assembler.transform(past.where(F.col("student_id") % 2 == 1)))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc >= 0.75
    out = jobs.pass_outcome_model(spark, sf_mid).collect()
    assert out and all(0.0 <= r.p_pass <= 1.0 for r in out)


@pytest.mark.parametrize("stream_job,batch_job", [("stream_feed_ingest", "ingest_loads"), ("stream_change_alerts", "change_log_incremental")])
def test_streams_equal_batch(spark, sf_small, stream_job, batch_job):
    assert_same_rows(getattr(jobs, stream_job)(spark, sf_small).collect(), getattr(jobs, batch_job)(spark, sf_small).collect())


def test_stream_summary_equals_full_summary(spark, sf_small):
    assert_same_rows(jobs.stream_summary_updates(spark, sf_small).collect(), jobs.incremental_summary_refresh(spark, sf_small).collect())


def test_stream_quarantine_and_hourly_counts(spark, sf_small):
    import pyarrow.parquet as pq

    q = jobs.stream_reject_quarantine(spark, sf_small).collect()
    batch = [r for r in jobs.reject_bad_rows(spark, sf_small).collect() if r.failed_columns]
    assert sorted((r.doc_id, r.item_pos, tuple(r.failed_columns)) for r in q) == sorted(
        (r.doc_id, r.item_pos, tuple(r.failed_columns)) for r in batch
    )
    docs = pq.read_table(f"{sf_small}/feed_documents.parquet").to_pylist()
    hours = collections.defaultdict(lambda: [0, set(), 0])
    for d in docs:
        h = d["received_at"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        hours[h][0] += 1
        hours[h][1].add(d["student_id"])
        hours[h][2] += len(d["body"].encode("utf-8"))
    expected = [(h, n, len(s), b) for h, (n, s, b) in hours.items()]
    assert_same_rows(jobs.stream_windowed_load_counts(spark, sf_small).collect(), expected)


def test_exam_correlation_of_equal_grades_is_null(spark):
    pairs = [("same", 5, y) for y in (1, 2, 3)] + [("rising", x, 2 * x) for x in (1, 2, 3)]
    wide = spark.createDataFrame(pairs, "course_code string, p1 int, p2 int")
    found = {r.course_code: r.corr_p1_p2 for r in course_stats.exam_correlation(wide).collect()}
    assert found["same"] is None and found["rising"] == pytest.approx(1.0)
