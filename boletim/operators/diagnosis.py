"""Written diagnoses from a language model, one request per student.

* ``render_report_text`` renders each student's summary rows as a plain-text
  table, JVM-side: widths come from a per-student window, lines are padded
  with ``lpad`` and joined in key order.
* ``build_prompts`` wraps the table in an analyst prompt.
* ``llm_diagnosis`` sends each prompt to a text model the caller supplies,
  from ``mapInPandas`` tasks: one client per task, a bounded pool of threads
  per task (calls wait on the network, not on the CPU), three attempts, a
  five-second wait after a service-unavailable error, shared by all such calls.
* ``diagnose_once`` asks in parts and stores each part's answers as soon as it
  is complete. A rerun asks only for prompts that failed or have no answer, also
  after a run that died.

Prompts carry grades, so there is no default client: the caller passes a
factory that builds one on each executor.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boletim.functions.convert import short_decimal_text
from boletim.operators.answer_journal import AnswerJournal
from boletim.policy import DEFAULT_POLICY, GradingPolicy
from boletim.session import cut_lineage, fs_exists, new_work_dir

REPORT_COLUMNS = ("course_code", "course_name", "pass_mark", "score", "status")
RESULT_SCHEMA = "student_id bigint, response string, error string, attempts int"


def render_report_text(summary: DataFrame) -> DataFrame:
    """One row per student with ``table_text``: a header line and one line per
    summary row in (code, name, score, status) order, each cell left-padded to
    its column's widest value for that student, cells two spaces apart."""
    cells = summary.select(
        "student_id",
        F.coalesce(F.col("course_code"), F.lit("")).alias("course_code"),
        F.coalesce(F.col("course_name"), F.lit("")).alias("course_name"),
        short_decimal_text(F.col("pass_mark").cast("decimal(12,2)")).alias("pass_mark"),
        short_decimal_text(F.col("score").cast("decimal(12,2)")).alias("score"),
        F.coalesce(F.col("status"), F.lit("")).alias("status"),
        F.col("course_code").alias("_k1"),
        F.col("course_name").alias("_k2"),
        F.col("score").alias("_k3"),
        F.col("status").alias("_k4"),
    )
    student = Window.partitionBy("student_id")
    widths = {c: F.greatest(F.max(F.length(c)).over(student), F.lit(len(c))) for c in REPORT_COLUMNS}
    sized = cells.withColumns({f"_w_{c}": w for c, w in widths.items()})
    line = F.concat_ws("  ", *[F.lpad(F.col(c), F.col(f"_w_{c}"), " ") for c in REPORT_COLUMNS])
    header = F.concat_ws("  ", *[F.lpad(F.lit(c), F.col(f"_w_{c}"), " ") for c in REPORT_COLUMNS])
    lines = sized.select("student_id", header.alias("_header"), F.struct("_k1", "_k2", "_k3", "_k4", line.alias("line")).alias("_row"))
    per_student = lines.groupBy("student_id").agg(
        F.first("_header").alias("_header"), F.sort_array(F.collect_list("_row")).alias("_rows")
    )
    body = F.array_join(F.transform("_rows", lambda r: r["line"]), "\n")
    return per_student.select("student_id", F.concat_ws("\n", F.col("_header"), body).alias("table_text"))


def prompt_parts(policy: GradingPolicy = DEFAULT_POLICY) -> tuple[str, str]:
    """The text before and after each student's table."""
    mark = f"{policy.pass_mark:.1f}"
    before = "Responda como analista de desempenho educacional. Notas de um estudante, uma disciplina por linha:\n\n"
    after = (
        "\n\nUse somente estes dados e numere as três partes da resposta:\n"
        "1. Resumo executivo, em um parágrafo.\n"
        f"2. Análise de risco: ordene por urgência o que está mais longe de {mark} e justifique a ordem.\n"
        "3. Plano de ação: tarefas para as próximas semanas, da mais urgente à menos urgente.\n"
    )
    return before, after


def build_prompts(texts: DataFrame, policy: GradingPolicy = DEFAULT_POLICY) -> DataFrame:
    before, after = prompt_parts(policy)
    return texts.select("student_id", F.concat(F.lit(before), F.col("table_text"), F.lit(after)).alias("prompt"))


def call_in_rounds(attempt: Callable, calls: Sequence, attempts: int, wait_s: float, run=map, sleep=time.sleep) -> list[tuple]:
    """(response, error, attempts made) of each call, in order. ``attempt(call, n)``
    returns these three for the n-th attempt. Calls whose error text contains '503'
    are made again together after one wait, so no waiting call holds a thread;
    there is no wait after the last attempt."""
    outcomes: list[tuple] = [()] * len(calls)
    left = list(range(len(calls)))
    for n in range(1, attempts + 1):
        for i, outcome in zip(left, list(run(lambda i: attempt(calls[i], n), left))):
            outcomes[i] = outcome
        left = [i for i in left if outcomes[i][1] is not None and "503" in outcomes[i][1]]
        if not left:
            break
        if n < attempts:
            sleep(wait_s)
    return outcomes


def call_once(client, prompt: str, request_id: str) -> tuple[str | None, str | None]:
    """(response, error). The client is called as ``client.generate(prompt,
    request_id)``; the request id (the student id) lets a provider deduplicate
    retried requests. Never raises."""
    try:
        return str(client.generate(prompt, request_id)), None
    except Exception as exc:  # any client failure becomes a result row
        return None, str(exc)


def call_with_retries(client, prompt: str, request_id: str, attempts: int = 3, wait_s: float = 5.0, sleep=time.sleep):
    """(response, error, attempts made) of one prompt."""
    return call_in_rounds(lambda call, n: (*call_once(client, *call), n), [(prompt, request_id)], attempts, wait_s, sleep=sleep)[0]


def llm_diagnosis(
    prompts: DataFrame,
    client_factory: Callable[[], object],
    attempts: int = 3,
    wait_s: float = 5.0,
    partitions: int | None = None,
    threads_per_task: int = 16,
    journal_dir: str | None = None,
) -> DataFrame:
    """(student_id, response, error, attempts) per prompt. ``partitions``
    bounds the number of concurrent tasks, ``threads_per_task`` the calls in
    flight per task. With ``journal_dir``, a folder that all executors share,
    a task that runs again asks no answered prompt again."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        journal = AnswerJournal(journal_dir) if journal_dir else None

        def ask(call: tuple[str, str], n: int) -> tuple[str | None, str | None, int]:
            prompt, request_id = call
            if journal and n == 1 and (known := journal.find(request_id, prompt)):
                return known[0], None, known[1]
            response, error = call_once(client, prompt, request_id)
            if journal and response is not None:
                journal.keep(request_id, prompt, response, n)
            return response, error, n

        with ThreadPoolExecutor(max_workers=threads_per_task) as pool:
            for batch in batches:
                calls = list(zip(batch["prompt"], batch["student_id"].astype(str)))
                results = call_in_rounds(ask, calls, attempts, wait_s, run=pool.map)
                yield pd.DataFrame(
                    {
                        "student_id": batch["student_id"].astype("int64"),
                        "response": [r[0] for r in results],
                        "error": [r[1] for r in results],
                        "attempts": pd.Series([r[2] for r in results], dtype="int32"),
                    }
                )

    source = prompts.select("student_id", "prompt")
    if partitions:
        # Round-robin with an explicit count: the optimizer keeps it, whereas a
        # hash repartition on student_id would merge into an earlier shuffle
        # that adaptive execution may have coalesced into a single task.
        source = source.repartition(partitions)
    return source.mapInPandas(run, RESULT_SCHEMA)


def diagnose_once(
    spark: SparkSession,
    prompts: DataFrame,
    client_factory: Callable[[], object],
    answers_dir: str,
    prompts_per_part: int = 100_000,
    **options,
) -> DataFrame:
    """Call the model for prompts without a stored response and return the
    outcome of every prompt.

    Outcomes are keyed by student and a hash of the prompt, so a changed report
    asks again while a rerun of the same report reuses what was paid for. They
    are stored after every ``prompts_per_part`` prompts. Until then single answers
    are kept in ``<answers_dir>-journal``, so that a lost executor or run costs only
    the calls in flight. The journal can be deleted between runs."""
    keyed = cut_lineage(prompts.select("student_id", "prompt", F.sha2("prompt", 256).alias("prompt_hash")))
    key = ["student_id", "prompt_hash"]
    answered = _outcomes(spark, answers_dir).where(F.col("response").isNotNull())
    todo = keyed.join(answered, key, "left_anti")
    parts = -(-todo.count() // prompts_per_part)
    if parts:
        waiting = new_work_dir(spark, "prompts")
        todo.withColumn("part", F.pmod(F.xxhash64(*key), F.lit(parts))).write.partitionBy("part").parquet(waiting)
        hashes = spark.read.schema("student_id bigint, prompt string, prompt_hash string, part bigint").parquet(waiting)
        for part in range(parts):
            chosen = hashes.where(F.col("part") == part)
            answers = llm_diagnosis(chosen, client_factory, journal_dir=f"{answers_dir.rstrip('/')}-journal", **options)
            fresh = answers.join(chosen.select(*key), "student_id")
            fresh.withColumn("asked_at", F.current_timestamp()).write.mode("append").parquet(answers_dir)
    return keyed.join(_outcomes(spark, answers_dir), key).select("student_id", "response", "error", "attempts")


def _outcomes(spark: SparkSession, answers_dir: str) -> DataFrame:
    """The response of each prompt asked so far, or else its last error."""
    schema = f"{RESULT_SCHEMA}, prompt_hash string, asked_at timestamp"
    if not fs_exists(spark, answers_dir):
        return spark.createDataFrame([], schema)
    best = F.max_by(F.struct("response", "error", "attempts"), F.struct(F.col("response").isNotNull(), "asked_at"))
    stored = spark.read.schema(schema).parquet(answers_dir).groupBy("student_id", "prompt_hash").agg(best.alias("_best"))
    return stored.select("student_id", "prompt_hash", "_best.*")


def diagnosis_batch(
    spark: SparkSession,
    summary: DataFrame,
    client_factory: Callable[[], object],
    answers_dir: str,
    policy: GradingPolicy = DEFAULT_POLICY,
    **options,
) -> DataFrame:
    """Summary -> report text -> prompt -> stored diagnosis, per student."""
    prompts = build_prompts(render_report_text(summary), policy)
    options.setdefault("partitions", spark.sparkContext.defaultParallelism)
    answers = diagnose_once(spark, prompts, client_factory, answers_dir, **options)
    return prompts.join(answers, "student_id").select("student_id", "prompt", "response", "error", "attempts")
