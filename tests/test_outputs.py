"""Exports, report text, prompts and model calls."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from boletim import jobs
from boletim.operators import diagnosis, export, reports
from boletim.sources import lines
from tests.helpers import assert_same_rows


def test_export_round_trip_and_replace(spark, sf_small, scratch_dir):
    summary = jobs.performance_summary(spark, sf_small)
    folder = f"{scratch_dir}/export"
    export.export_report(summary.limit(5), folder, "csv", jobs.SUMMARY_KEYS)
    written = export.export_report(summary, folder, "csv", jobs.SUMMARY_KEYS).collect()
    back = export.read_export(spark, folder, "csv", schema=summary.schema).collect()
    assert_same_rows(back, summary.collect())
    assert sorted(r.row_no for r in written) == list(range(1, len(written) + 1))
    ordered = sorted(written, key=lambda r: r.row_no)
    keys = [(r.student_id, r.course_code, r.course_name or "", r.score) for r in ordered]
    assert keys == sorted(keys)


def test_csv_export_keeps_odd_text_and_replaces_the_last_one(spark, scratch_dir):
    names = ['say "hi"', "two\nlines", "cr\r\nlf", " padded ", "a,b", "back\\slash\\", "", None, '"', "#x"]
    rows = spark.createDataFrame(list(enumerate(names)), "student_id bigint, course_name string")
    for report in (rows.limit(3), rows):
        export.export_report(report, f"{scratch_dir}/odd", "csv", ["student_id"])
    plain = spark.read.options(header=True, escape='"', multiLine=True, nullValue="\0").csv(f"{scratch_dir}/odd")
    assert {int(r.student_id): r.course_name for r in plain.collect()} == dict(enumerate(names))


def test_export_refuses_other_folders(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/mine")
    with pytest.raises(FileExistsError):
        export.export_report(spark.range(2), f"{scratch_dir}/mine", "parquet")
    assert spark.read.parquet(f"{scratch_dir}/mine").count() == 3


def test_parquet_export(spark, sf_small, scratch_dir):
    summary = jobs.performance_summary(spark, sf_small)
    export.export_report(summary, f"{scratch_dir}/p", "parquet", jobs.SUMMARY_KEYS)
    assert_same_rows(export.read_export(spark, f"{scratch_dir}/p", "parquet").collect(), summary.collect())


def test_detail_export_headers(spark, sf_small, scratch_dir):
    t = jobs._tables(spark, sf_small)
    detail = reports.performance_detail(t.offerings, t.assessments, t.weights)
    out = export.detail_report_export(detail, f"{scratch_dir}/d")
    assert out.columns == ["student_id", "codigo", "disciplina", "p1", "p2", "p3", "p4", "t1", "t2", "t3", "t4", "meta", "nota_atual", "status"]
    raw = spark.read.option("header", True).csv(f"{scratch_dir}/d")
    assert raw.columns[1:4] == ["Código", "Disciplina", "P1"] and raw.count() == detail.count()


def test_profile_column_widths(spark, sf_small):
    t = jobs._tables(spark, sf_small)
    detail = reports.performance_detail(t.offerings, t.assessments, t.weights)
    widths = {r.column_name: (r.max_len, r.width) for r in export.profile_column_widths(detail).collect()}
    rows = detail.collect()
    longest = max(len(r.course_name) for r in rows if r.course_name)
    assert widths["Disciplina"][0] == max(longest, len("Disciplina"))
    assert widths["Meta"] == (4, 10)
    assert all(w == max(m + 3, 10) for m, w in widths.values())


def test_render_report_text(spark):
    rows = [(1, "B2", "Beta", 6.0, 7.5, "Aprovado"), (1, "A1", "Alfa longa", 6.0, 5.13, "Faltam 0.88 pts"), (2, "A1", "Alfa", 6.0, 0.0, "Faltam 6.0 pts")]
    summary = spark.createDataFrame(rows, "student_id bigint, course_code string, course_name string, pass_mark double, score double, status string")
    text = {r.student_id: r.table_text for r in diagnosis.render_report_text(summary).collect()}
    lines = text[1].split("\n")
    assert lines[0] == "course_code  course_name  pass_mark  score           status"
    assert lines[1] == "         A1   Alfa longa        6.0   5.13  Faltam 0.88 pts"
    assert lines[2] == "         B2         Beta        6.0    7.5         Aprovado"
    assert not text[2].endswith("\n")


def test_build_prompts_wraps_once(spark, sf_small):
    texts = jobs.render_report_text(spark, sf_small)
    prompts = {r.student_id: r.prompt for r in diagnosis.build_prompts(texts).collect()}
    for r in texts.collect():
        assert prompts[r.student_id].count(r.table_text) == 1
        assert "6.0" in prompts[r.student_id]


class ScriptedClient:
    """A made-up model client: fails per request id as scripted, then answers."""

    def __init__(self, script):
        self.script, self.calls = script, {}

    def generate(self, prompt, request_id):
        n = self.calls.get(request_id, 0) + 1
        self.calls[request_id] = n
        failures = self.script.get(int(request_id), [])
        if n <= len(failures):
            raise RuntimeError(failures[n - 1])
        return f"answer {request_id}"


SCRIPT = {1: [], 2: ["503 unavailable", "503 unavailable"], 3: ["503", "503", "503"], 4: ["400 bad request"]}


def _prompts(spark):
    return spark.createDataFrame([(i, f"prompt {i}") for i in SCRIPT], "student_id bigint, prompt string")


def test_retry_rules(spark):
    out = {r.student_id: r for r in diagnosis.llm_diagnosis(_prompts(spark), lambda: ScriptedClient(SCRIPT), wait_s=0.01, partitions=2).collect()}
    assert (out[1].response, out[1].error, out[1].attempts) == ("answer 1", None, 1)
    assert (out[2].response, out[2].attempts) == ("answer 2", 3)
    assert (out[3].response, out[3].error, out[3].attempts) == (None, "503", 3)
    assert (out[4].response, out[4].error, out[4].attempts) == (None, "400 bad request", 1)


def test_no_wait_after_last_attempt():
    waits = []
    diagnosis.call_with_retries(ScriptedClient({7: ["503"] * 3}), "p", "7", sleep=waits.append, wait_s=5)
    assert waits == [5, 5]


def test_calls_share_the_wait_for_a_retry():
    """Forty made-up prompts that fail twice cost two waits, not two each."""
    waits, client = [], ScriptedClient({n: ["503", "503"] for n in range(40)})
    attempt = lambda call, n: (*diagnosis.call_once(client, *call), n)
    out = diagnosis.call_in_rounds(attempt, [("p", str(n)) for n in range(40)], 3, 5, sleep=waits.append)
    assert waits == [5, 5] and {r[2] for r in out} == {3} and {r[1] for r in out} == {None}


def test_a_rerun_asks_only_for_missing_answers(spark, scratch_dir):
    answers = f"{scratch_dir}/answers"
    first = diagnosis.diagnose_once(
        spark, _prompts(spark), lambda: ScriptedClient(SCRIPT), answers, prompts_per_part=2, wait_s=0.01
    )
    assert {r.student_id: r.response for r in first.collect()} == {1: "answer 1", 2: "answer 2", 3: None, 4: None}

    class Later:
        def generate(self, prompt, request_id):
            return f"later {request_id}"

    again = diagnosis.diagnose_once(spark, _prompts(spark), Later, answers, wait_s=0.01)
    assert {r.student_id: r.response for r in again.collect()} == {1: "answer 1", 2: "answer 2", 3: "later 3", 4: "later 4"}


def test_a_died_run_keeps_its_finished_parts(spark, scratch_dir):
    answers = f"{scratch_dir}/answers"

    def dying():
        if len(list(Path(answers).glob("part-*"))):
            raise RuntimeError("made-up crash after the first part")
        return ScriptedClient({})

    prompts = spark.createDataFrame([(i, f"prompt {i}") for i in range(40)], "student_id bigint, prompt string")
    with pytest.raises(Exception, match="made-up crash"):
        diagnosis.diagnose_once(spark, prompts, dying, answers, prompts_per_part=10, wait_s=0.01)
    kept = {r.student_id for r in spark.read.parquet(answers).collect()}
    assert 0 < len(kept) < 40

    class Later:
        def generate(self, prompt, request_id):
            return "later"

    out = diagnosis.diagnose_once(spark, prompts, Later, answers, wait_s=0.01).collect()
    assert {r.student_id for r in out if r.response != "later"} == kept and len(out) == 40


def test_a_killed_task_asks_no_answered_prompt_again(spark, scratch_dir):
    calls = Path(scratch_dir, "calls")

    class Dying:
        """Made up: its process dies at the first request for student 25."""

        def generate(self, prompt, request_id):
            with calls.open("a") as log:
                log.write(f"{request_id}\n")
            if request_id == "25" and calls.read_text().split().count("25") == 1:
                os._exit(1)
            return f"answer {request_id}"

    prompts = spark.createDataFrame([(i, f"prompt {i}") for i in range(40)], "student_id bigint, prompt string")
    options = {"partitions": 1, "threads_per_task": 1}
    with pytest.raises(Exception):
        diagnosis.diagnose_once(spark, prompts, Dying, f"{scratch_dir}/answers", **options)
    before = calls.read_text().split()
    out = diagnosis.diagnose_once(spark, prompts, Dying, f"{scratch_dir}/answers", **options).collect()
    assert {r.student_id: r.response for r in out} == {i: f"answer {i}" for i in range(40)}
    assert len(before) > 1 and sorted(calls.read_text().split(), key=int) == sorted([*map(str, range(40)), "25"], key=int)


def test_a_stopped_swap_is_completed(spark, scratch_dir, monkeypatch):
    folder, old, new = f"{scratch_dir}/report", spark.range(3), spark.range(5)
    export.export_report(old, folder, "parquet")
    rename, done = export.fs_rename, []

    def stopping(*paths):
        if done:
            raise KeyboardInterrupt
        done.append(paths)
        rename(*paths)

    monkeypatch.setattr(export, "fs_rename", stopping)
    with pytest.raises(KeyboardInterrupt):
        export.export_report(new, folder, "parquet")
    monkeypatch.undo()
    assert not Path(folder).exists()
    assert export.read_export(spark, folder, "parquet").count() == 5
    export.export_report(old, folder, "parquet")
    assert export.read_export(spark, folder, "parquet").count() == 3


def test_single_steps_write_their_outputs(spark, odd_dir, scratch_dir):
    t = jobs._tables(spark, odd_dir)
    jobs.scan_feed(spark, odd_dir, f"{scratch_dir}/scan")
    bad = {r.doc_id for r in jobs.reject_bad_rows(spark, odd_dir).where("item_pos = -1").collect()}
    assert {r.doc_id for r in spark.read.parquet(f"{scratch_dir}/scan/rejected_documents").collect()} == bad

    jobs.apply_overrides(spark, odd_dir, f"{scratch_dir}/overrides")
    rejected = spark.read.parquet(f"{scratch_dir}/overrides/rejected_lines")
    converted = lines.convert_override_lines(lines.scan_overrides(t.override_lines))
    assert rejected.count() == converted.where("size(failed_columns) > 0").count()

    returned = jobs.refresh_weights(spark, odd_dir, f"{scratch_dir}/weights").collect()
    assert_same_rows(spark.read.parquet(f"{scratch_dir}/weights/weights").collect(), returned)

    once = jobs.grade_change_log(spark, odd_dir, f"{scratch_dir}/log").count()
    assert jobs.grade_change_log(spark, odd_dir, f"{scratch_dir}/log").count() == once
    whole = jobs.change_log_incremental(spark, odd_dir, f"{scratch_dir}/log").collect()
    assert_same_rows(whole, jobs.change_log_incremental(spark, odd_dir).collect())
