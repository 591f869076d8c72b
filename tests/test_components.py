"""Components of chains and stars, and section components built on them."""

from __future__ import annotations

from boletim.functions.convert import integral_id
from boletim.operators.components import connected_components
from boletim.operators.graph import co_enrollment_components
from boletim.sources.feed import parse_documents, scan_feed


def test_long_chain_star_and_odd_edges(spark):
    chain = [(i, i + 1) for i in range(100, 550)]
    star = [(7, i) for i in range(1000, 1040)]
    odd = [(101, 100), (3, 3), (None, 5), (7, 1000)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star + odd, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 551)} | {7: 7} | {i: 7 for i in range(1000, 1040)}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_sections_in_a_chain_form_one_component(spark):
    rows = [(s, s + k, "Cursando") for s in range(420) for k in (0, 1)] + [(900, 5000, "Cursando"), (901, 6000, "Trancado")]
    offerings = spark.createDataFrame(rows, "student_id long, offering_id long, enrollment_status string")
    found = {(r.component_id, r.component_size, r.n_students) for r in co_enrollment_components(offerings).collect()}
    assert found == {(0, 421, 420), (5000, 1, 1)}


def test_ids_with_a_small_fraction_do_not_convert(spark):
    cells = ["40001234", "40001234.0", "40001234.0000001", "4.0001234e7", "1.5", " ", None]
    frame = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    found = [r[0] for r in frame.orderBy("i").select(integral_id(frame.c)).collect()]
    assert found == [40001234, 40001234, None, 40001234, None, None, None]


def test_an_element_that_is_no_object_keeps_the_others(spark):
    # Made-up feed bodies: one stray element, and text that is not strict JSON.
    bodies = ['{"data": [{"PROVA": "P1", "NOTA": 7.5}, 3, {"PROVA": "P2"}]}', "{'data': [{'PROVA': 'P1'}]}"]
    documents = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "doc_id long, body string")
    rows = scan_feed(parse_documents(documents)).orderBy("doc_id", "item_pos").collect()
    assert [(r.doc_id, r.item_pos, r.prova) for r in rows] == [(0, 0, "P1"), (0, 1, None), (0, 2, "P2")]
