"""Feed parsing, conversions and rejects on small documents built here.

The feed bodies below are made up for the tests, including the broken ones.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from boletim.functions.convert import dot_decimal, integral_id, integral_id_failed, short_decimal_text
from boletim.schema import FEED_DOCUMENTS, FEED_FIELDS, GRADE
from boletim.sources import feed, lines

T0 = datetime.datetime(2026, 10, 2, 3, 0, 0)

BODIES = [
    (1, '{"data": [{"IDTURMADISC": 101, "CODDISC": "C1", "PROVA": "P1", "NOTA": 7.5, "VALOR": 10.0, "CODPROVA": "5"}]}'),
    (2, '{"status": "ok", "data": [{"IDTURMADISC": "101.0", "PROVA": "P1 ", "NOTA": "7,5"}, {"IDTURMADISC": "1.5", "NOTA": null, "EXTRA": {"x": 1}}]}'),
    (3, '{"data": [{"IDTURMADISC": 7, "DISCIPLINA": "C\\u00e1lculo  ", "NOTA": ""}'),
    (4, "{}"),
    (5, '{"data": null}'),
    (6, '{"data": []}'),
    (7, ""),
    (8, '{"data": {"IDTURMADISC": 1}}'),
    (9, '{"data": []} and more'),
    (10, '{"data": []}, {"data": []}'),
    (11, '{"data": []} {"data": []}'),
    (12, ' [1, 2]\n'),
    (13, '[1], 2'),
    (14, "null"),
]


def _docs(spark):
    rows = [(d, 9, 61, T0, b) for d, b in BODIES]
    return spark.createDataFrame(rows, FEED_DOCUMENTS)


def test_validity_and_items(spark):
    parsed = feed.parse_documents(_docs(spark))
    valid = {r.doc_id: r.valid for r in parsed.collect()}
    assert valid == {1: True, 2: True, 3: False, 4: True, 5: True, 6: True, 7: False, 8: True, **dict.fromkeys((9, 10, 11, 13), False), 12: True, 14: True}
    items = feed.scan_feed(parsed).orderBy("doc_id", "item_pos").collect()
    assert [(r.doc_id, r.item_pos) for r in items] == [(1, 0), (2, 0), (2, 1)]
    first = items[0]
    assert (first.idturmadisc, first.nota, first.valor, first.codprova) == ("101", "7.5", "10.0", "5")
    assert items[1].prova == "P1 " and items[1].nota == "7,5"
    assert items[2].nota is None and items[2].coddisc is None


def test_numbers_keep_their_text(spark):
    numbers = ["10.00", "1e2", "-0", "-0.50", "1E+2", "12345678901234567890123", "0.1000000000000000055"]
    inside = r'a \\\" \"NOTA\": 1.50 }'
    bodies = [f'{{"data":[{{"NOTA" : {n}, "ETAPA":"{inside}", "VALOR":{n}}}]}}' for n in numbers]
    broken = ["01", "1.", "1e", ".5", "+1", "--1", "1.5.2", "1 2", "0x1", "NaN"]
    bodies += [f'{{"data":[{{"NOTA":{n}}}]}}' for n in broken]
    bodies += ['{"data":[{"NOTA":1}]}],"x":[1', '{"data":[]}],"body":[{}', '{"data":[{"NOTA":2.50}],"x":[1]}', '{"data":[1, {"NOTA":2.50}],"x":[1]}']
    parsed = feed.parse_documents(spark.createDataFrame([(i, 9, 61, T0, b) for i, b in enumerate(bodies)], FEED_DOCUMENTS))
    assert [r.valid for r in parsed.orderBy("doc_id").collect()] == [True] * 7 + [False] * 12 + [True] * 2
    items = {(r.doc_id, r.item_pos): r for r in feed.scan_feed(parsed).collect()}
    assert [items[i, 0].nota for i in range(7)] == numbers == [items[i, 0].valor for i in range(7)]
    assert items[0, 0].etapa == r'a \" "NOTA": 1.50 }'
    assert items[19, 0].nota == "2.50" == items[20, 1].nota and items[20, 0].nota is None


def test_long_texts_with_escapes_are_read(spark):
    text = r"\u00e9\n" * 200_000
    body = f'{{"data":[{{"EXTRA":"{text}","NOTA":1.0}}]}}'
    parsed = feed.parse_documents(spark.createDataFrame([(1, 9, 61, T0, body)], FEED_DOCUMENTS))
    assert [r.nota for r in feed.scan_feed(parsed).collect()] == ["1.0"]


def test_reject_bad_rows(spark):
    rejects = {(r.doc_id, r.item_pos): r.failed_columns for r in feed.reject_bad_rows(feed.parse_documents(_docs(spark))).collect()}
    assert rejects[(1, 0)] == []
    assert rejects[(2, 0)] == ["nota"]
    assert rejects[(2, 1)] == ["idturmadisc"]
    assert rejects[(3, -1)] == ["body"] and rejects[(7, -1)] == ["body"]
    assert (4, -1) not in rejects


def test_conversions(spark):
    df = spark.createDataFrame(
        [("40001234",), ("40001234.0",), ("1.5",), ("abc",), ("",), (None,), ("7,5",), ("-0.25",), (" 12 ",)], "s string"
    )
    got = df.select("s", integral_id(F.col("s")).alias("i"), dot_decimal(F.col("s"), GRADE).alias("d")).collect()
    by = {r.s: (r.i, r.d) for r in got}
    assert by["40001234"] == (40001234, None) and by["40001234.0"][0] == 40001234
    assert by["1.5"] == (None, Decimal("1.5000"))
    assert by["abc"] == (None, None) and by[""] == (None, None) and by["7,5"] == (None, None)
    assert by["-0.25"][1] == Decimal("-0.2500") and by[" 12 "][0] == 12


def test_scientific_ids_and_blank_cells(spark):
    whole = {"4.2e1": 42, "1e-7": None, "400012340000001e-7": None, "420e-1": 42, "0e-9": 0, "4.25e1": None, "1e400": None, "5E3": 5000}
    blank = ["", " ", "\t", "\n", "\u00a0 \u2003"]
    df = spark.createDataFrame([(t,) for t in [*whole, *blank]], "s string")
    rows = df.select("s", integral_id(F.col("s")).alias("i"), integral_id_failed(F.col("s")).alias("failed")).collect()
    assert {r.s: r.i for r in rows if r.s in whole} == whole
    assert {r.s: r.failed for r in rows} == {t: i is None for t, i in whole.items()} | dict.fromkeys(blank, False)


def test_short_decimal_text(spark):
    df = spark.createDataFrame([(Decimal("6.00"),), (Decimal("0.40"),), (Decimal("0.88"),), (Decimal("12.50"),), (Decimal("-1.00"),)], "d decimal(12,2)")
    assert [r.t for r in df.select(short_decimal_text(F.col("d")).alias("t")).collect()] == ["6.0", "0.4", "0.88", "12.5", "-1.0"]


def test_override_lines_convert_and_reject(spark):
    # Made-up override cells: an id with '.0', a comma grade, 'NA', a blank grade.
    rows = [
        (9, 61, 1, "40001234.0", "5", "X", "P1", "E", "10.0", "7.5", None),
        (9, 61, 2, "40001234", "5", "X", "P2", "E", "10.0", "7,5", None),
        (9, 61, 3, "40001234", "5", "X", "P3", "E", "10.0", "NA", None),
        (9, 61, 4, "40001234", "5", "X", "T1", "E", "10.0", None, None),
    ]
    from boletim.schema import OVERRIDE_LINES

    conv = lines.convert_override_lines(lines.scan_overrides(spark.createDataFrame(rows, OVERRIDE_LINES)))
    out = {r.line_no: (r.offering_id, r.grade, r.failed_columns) for r in conv.collect()}
    assert out[1] == (40001234, Decimal("7.5000"), [])
    assert out[2][2] == ["nota_obtida"] and out[3][2] == ["nota_obtida"]
    assert out[4] == (40001234, None, [])


def test_scan_feed_matches_python_parser(spark, sf_mid):
    import json

    import pyarrow.parquet as pq

    from boletim.sources.tables import GradebookTables

    docs = pq.read_table(f"{sf_mid}/feed_documents.parquet").to_pylist()
    expected = set()
    for d in docs:
        try:
            body = json.loads(d["body"], parse_float=str, parse_int=str)
        except ValueError:
            continue
        data = body.get("data") if isinstance(body, dict) else None
        for i, item in enumerate(data if isinstance(data, list) else []):
            expected.add((d["doc_id"], i, *(item.get(f) for f in FEED_FIELDS)))
    found = feed.scan_feed(feed.parse_documents(GradebookTables(spark, sf_mid).feed_documents))
    rows = found.select("doc_id", "item_pos", *(f.lower() for f in FEED_FIELDS)).collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected


def test_file_readers(spark, scratch_dir):
    """Feed JSON files and CSV files written here (made up for the test) read
    back into the same layouts as the raw tables."""
    import os

    from boletim.sources.lines import read_overrides_csv, read_weights_csv

    for sid, body in ((7, '{"data": [{"IDTURMADISC": 1, "PROVA": "P1", "NOTA": 5.5}]}'), (8, '{"data": [')):
        os.makedirs(f"{scratch_dir}/feed/student_id={sid}", exist_ok=True)
        with open(f"{scratch_dir}/feed/student_id={sid}/doc.json", "w", encoding="utf-8") as fh:
            fh.write(body)
    docs = feed.read_feed_files(spark, f"{scratch_dir}/feed", load_id=61)
    parsed = {r.student_id: r.valid for r in feed.parse_documents(docs).collect()}
    assert parsed == {7: True, 8: False}
    assert [r.nota for r in feed.scan_feed(feed.parse_documents(docs)).collect()] == ["5.5"]

    os.makedirs(f"{scratch_dir}/weights", exist_ok=True)
    with open(f"{scratch_dir}/weights/pesos.csv", "w", encoding="utf-8") as fh:
        fh.write("peso_t1,cod_disc,peso_p1,peso_p2,peso_p3,peso_p4,peso_t2,peso_t3,peso_t4\n")
        fh.write("0.25,C1,0.25,0.35,0,0,0.15,0,0\n0.5, c2 ,0.5,,0,0,0,0,0\n")
    w = {r.line_no: r for r in read_weights_csv(spark, f"{scratch_dir}/weights", 61).collect()}
    assert (w[1].cod_disc, w[1].peso_p1, w[1].peso_t1) == ("C1", "0.25", "0.25")
    assert w[2].cod_disc == " c2 " and w[2].peso_p2 is None

    os.makedirs(f"{scratch_dir}/over/student_id=7", exist_ok=True)
    with open(f"{scratch_dir}/over/student_id=7/notas.csv", "w", encoding="utf-8") as fh:
        fh.write("id_turma_disc,cod_prova,disciplina,prova,etapa,valor_maximo,nota_obtida,data_prova\n")
        fh.write("1,5,Cálculo,P1,E,10.0,7.5,2026-09-01\n1,6,Cálculo,T1,E,10.0,\"7,5\",2026-09-02\n")
    o = read_overrides_csv(spark, f"{scratch_dir}/over", 61).orderBy("line_no").collect()
    assert [(r.student_id, r.line_no, r.prova, r.nota_obtida) for r in o] == [(7, 1, "P1", "7.5"), (7, 2, "T1", "7,5")]


@pytest.mark.parametrize("number,usual", [
    ("0", True), ("7", True), ("-3", True), ("4000485001", True), ("9.5", True), ("10.0", True), ("0.0", True), ("0.4025", True),
    ("10.00", False), ("1e2", False), ("-0", False), ("0.0001", False), ("12345678.5", False), ("7.123456789012345678", False),
])
def test_only_unusual_numbers_are_replaced_and_all_keep_their_text(spark, number, usual):
    body = f'{{"data": [{{"PROVA": "P1", "NOTA": {number}}}]}}'
    documents = spark.createDataFrame([(1, body)], "doc_id bigint, body string")
    assert documents.select(F.col("body").rlike(feed.UNUSUAL_NUMBER)).first()[0] != usual
    assert feed.parse_documents(documents).select(F.col("items")[0]["NOTA"]).first()[0] == number
