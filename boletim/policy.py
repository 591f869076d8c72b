"""The grading rules of a term, in one immutable object.

Everything a report needs to know about how grades turn into a pass decision
lives here: the slot labels, which make-up exam can replace which exam, the
pass mark and the status labels. The defaults are the rules of the gradebook
this package was built for; a caller can pass another policy to any scoring
operator (for example a what-if pass mark).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal


@dataclass(frozen=True)
class GradingPolicy:
    # Exam, make-up exam and coursework slot labels, matched exactly.
    exams: tuple[str, ...] = ("P1", "P2", "P3", "P4")
    makeups: tuple[str, ...] = ("SUB1", "SUB2")
    coursework: tuple[str, ...] = ("T1", "T2", "T3", "T4")
    # Which make-up exam may replace each exam: SUB1 covers P1 and P2, SUB2 covers P3 and P4.
    makeup_for: tuple[tuple[str, str], ...] = (
        ("P1", "SUB1"),
        ("P2", "SUB1"),
        ("P3", "SUB2"),
        ("P4", "SUB2"),
    )
    pass_mark: Decimal = Decimal("6.0")
    # Status labels: a passing course, and the text around the missing points.
    passed_label: str = "Aprovado"
    gap_prefix: str = "Faltam "
    gap_suffix: str = " pts"
    # Grades that a report treats as full marks when asking "what if".
    full_marks: Decimal = Decimal("10")

    @property
    def slots(self) -> tuple[str, ...]:
        """All ten known slot labels, in report order."""
        return self.exams + self.makeups + self.coursework

    @property
    def weighted_slots(self) -> tuple[str, ...]:
        """The eight slots that carry a weight (make-ups only act through exams)."""
        return self.exams + self.coursework

    def with_pass_mark(self, mark) -> "GradingPolicy":
        return replace(self, pass_mark=Decimal(str(mark)))


DEFAULT_POLICY = GradingPolicy()


def slot_column(slot: str) -> str:
    """Column name that holds a slot's grade in wide rows: ``P1`` -> ``p1``."""
    return slot.lower()


def weight_column(slot: str) -> str:
    """Column name of a slot's weight: ``P1`` -> ``w_p1``."""
    return "w_" + slot.lower()
