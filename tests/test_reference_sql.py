"""Jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from boletim import jobs
from boletim.operators import audits, completeness, course_stats, reports
from tests.helpers import assert_same_rows, duck

CASES = [
    (jobs.performance_summary, reports.PERFORMANCE_SUMMARY_SQL),
    (jobs.performance_detail, reports.PERFORMANCE_DETAIL_SQL),
    (jobs.pass_mark_what_if, reports.PASS_MARK_WHAT_IF_SQL),
    (jobs.student_overview, reports.STUDENT_OVERVIEW_SQL),
    (jobs.course_pass_rates, course_stats.COURSE_PASS_RATES_SQL),
    (jobs.grade_distribution, course_stats.GRADE_DISTRIBUTION_SQL),
    (jobs.score_percentiles, course_stats.SCORE_PERCENTILES_SQL),
    (jobs.top_students_per_course, course_stats.TOP_STUDENTS_PER_COURSE_SQL),
    (jobs.at_risk_students, course_stats.AT_RISK_STUDENTS_SQL),
    (jobs.section_grade_stats, course_stats.SECTION_GRADE_STATS_SQL),
    (jobs.stage_grade_stats, course_stats.STAGE_GRADE_STATS_SQL),
    (jobs.grade_outlier_audit, course_stats.GRADE_OUTLIER_AUDIT_SQL),
    (jobs.retake_report, course_stats.RETAKE_REPORT_SQL),
    (jobs.section_roster, course_stats.SECTION_ROSTER_SQL),
    (jobs.grade_posting_latency, course_stats.GRADE_POSTING_LATENCY_SQL),
    (jobs.exam_correlation, course_stats.EXAM_CORRELATION_SQL),
    (jobs.grade_change_counts_daily, course_stats.GRADE_CHANGE_COUNTS_DAILY_SQL),
    (jobs.late_document_audit, audits.LATE_DOCUMENT_AUDIT_SQL),
    (jobs.feed_document_dedup, audits.FEED_DOCUMENT_DEDUP_SQL),
    (jobs.check_constraints, audits.CHECK_CONSTRAINTS_SQL),
    (jobs.missing_grade_report, completeness.MISSING_GRADE_REPORT_SQL),
    (jobs.change_log_reconciliation, completeness.CHANGE_LOG_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    d = str(data_root / folder)
    got = job(spark, d).collect()
    exp = duck(d).execute(sql).fetchall()
    assert_same_rows(got, exp)


WHATIF_CASES = [
    (jobs.makeup_effect, "MAKEUP_EFFECT_SQL"),
    (jobs.remaining_weight, "REMAINING_WEIGHT_SQL"),
    (jobs.needed_grade_to_pass, "NEEDED_GRADE_TO_PASS_SQL"),
    (jobs.best_worst_score, "BEST_WORST_SCORE_SQL"),
    (jobs.makeup_rescue, "MAKEUP_RESCUE_SQL"),
    (jobs.weights_change_impact, "WEIGHTS_CHANGE_IMPACT_SQL"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,name", WHATIF_CASES, ids=[c[1] for c in WHATIF_CASES])
def test_whatif_matches_reference_sql(spark, data_root, folder, job, name):
    from boletim.operators import whatif

    d = str(data_root / folder)
    got = job(spark, d).collect()
    exp = duck(d).execute(getattr(whatif, name)).fetchall()
    assert_same_rows(got, exp)
