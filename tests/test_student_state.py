"""What the keyed stream state keeps of a student's deliveries."""

from __future__ import annotations

from pyspark.sql import Row

from boletim.streaming.student_state import StudentDeliveries


class Kept:
    """Stands for Spark's state of one student."""

    def __init__(self):
        self.rows = []

    def get(self):
        return iter(self.rows)

    def put(self, rows):
        self.rows = list(rows)


def test_equal_documents_are_kept_once_with_their_last_arrival():
    class Handle:
        def getValueState(self, name, schema):
            return type("Empty", (), {"get": lambda self: None})()

        def getListState(self, name, schema):
            return sent

    sent, state = Kept(), StudentDeliveries()
    state.init(Handle())
    made_up = [Row(load_id=61, kind="document", sent=[at, at], content=text) for at, text in ((3, "a"), (1, "a"), (2, "b"))]
    out = list(state.handleInputRows((7,), iter(made_up), None))
    assert [(r.sent, r.content, r.first_load) for r in out] == [([3, 3], "a", 61), ([2, 2], "b", 61)]
    late = [Row(load_id=60, kind="document", sent=[9, 9], content="a"), Row(load_id=61, kind=None, sent=[9, 9], content=None)]
    assert len(list(state.handleInputRows((7,), iter(late), None))) == 3 and len(sent.rows) == 3
